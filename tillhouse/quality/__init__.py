"""Reports on data quality issues and how the loads handled them."""
