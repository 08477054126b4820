"""Business analytics built on the star schema."""
