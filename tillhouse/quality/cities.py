"""Map the city spellings that remain after cleaning to canonical city names."""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.operators.star import StarSchema
from tillhouse.runtime import materialize

# Accented Latin letters and their base letters, derived by Unicode (NFD) decomposition.
_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x180))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)

# Matches a trailing district or remark, separated from the city name by punctuation.
_SUFFIX_PATTERN = r'(?s)(?<=.)(?:[,;/\\("]| - ).*'


def merge_city_spellings(
    star: StarSchema, zip_margin: int = 25, dominance: int = 5, short_name: int = 3
) -> DataFrame:
    """Return one row per state and customer or seller city spelling, with its ``canonical_city``.

    Spellings are merged if they differ only in accents, spacing and punctuation (``match`` is
    ``variant``) or by a district suffix (``district``). A name is also treated as a typo (``slip``)
    of a more frequent name one edit away, but only if their zip prefixes agree, because distinct
    cities can have nearly identical names. This works for any alphabet and name length, and typos
    are resolved transitively. The most frequent spelling without a suffix names each group (``canonical``).

    Args:
        star: The star schema.
        zip_margin: How far a typo's zip prefix may fall outside the target city's typical range.
        dominance: Minimum ratio of target frequency to typo frequency when zip prefixes are unknown.
        short_name: Names up to this length are often one edit apart, so they must always meet ``dominance``.
    """
    columns = ("state", "city", "zip", "is_customer")
    customers = star.customers.select(
        "customer_state", "customer_city", "customer_zip_code_prefix", F.lit(True)
    )
    sellers = star.sellers.select(
        "seller_state", "seller_city", "seller_zip_code_prefix", F.lit(False)
    )
    spellings = materialize(
        customers.toDF(*columns)
        .unionByName(sellers.toDF(*columns))
        .filter(F.col("city") != "")
        .groupBy("state", "city")
        .agg(
            F.count_if("is_customer").alias("customer_count"),
            F.count_if(~F.col("is_customer")).alias("seller_count"),
            F.percentile_approx(
                F.col("zip").cast("bigint"), [0.05, 0.5, 0.95], 1000
            ).alias("zips"),
        )
        .withColumn("plain", ~F.col("city").rlike(_SUFFIX_PATTERN))
        .withColumn("name", _normalize_city(F.col("city")))
    )

    frequency = F.col("customer_count") + F.col("seller_count")
    is_well_formed = ~F.col("city").rlike(r"\p{M}|\s\s")
    spelling_rank = F.struct(
        "plain", frequency, is_well_formed, F.octet_length("city"), "city"
    )
    names = materialize(
        spellings.groupBy("state", "name").agg(
            F.sum(frequency).alias("uses"),
            F.max_by("city", spelling_rank).alias("usual_city"),
            F.max_by("zips", spelling_rank).alias("zips"),
        )
    )
    targets = names.join(
        _resolve_typo_chains(_find_typos(names, zip_margin, dominance, short_name)),
        ["state", "name"],
        "left",
    )

    canonical_city = F.coalesce("meant_city", "usual_city")
    match_type = (
        F.when(F.isnotnull("meant_city"), "slip")
        .when(F.col("city") == canonical_city, "canonical")
        .when(F.col("plain"), "variant")
        .otherwise("district")
    )
    return join_lookup(spellings, targets, ["state", "name"]).select(
        "state",
        "city",
        canonical_city.alias("canonical_city"),
        match_type.alias("match"),
        "customer_count",
        "seller_count",
    )


def _normalize_city(city: Column) -> Column:
    """Strip any suffix and keep lowercase, unaccented letters and digits, or the original text if none remain."""
    unaccented = F.translate(
        F.lower(F.regexp_replace(city, _SUFFIX_PATTERN, "")), _ACCENTED, _UNACCENTED
    )
    return F.coalesce(
        F.nullif(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", ""), F.lit("")), city
    )


def _find_typos(
    names: DataFrame, zip_margin: int, dominance: int, short_name: int
) -> DataFrame:
    """Find names that are typos of a more frequent ``target``, with its spelling as ``meant_city``."""
    name_stats = F.struct(
        "uses", F.length("name").alias("length"), "name", "usual_city", "zips"
    )
    candidates = names.select(
        F.xxhash64("state", "name").alias("id"),
        "state",
        "name",
        name_stats.alias("facts"),
    )
    keys = materialize(_single_edit_keys(candidates))
    # Names that share a key differ by one letter, so the alphabet size bounds the self-join's fan-out.
    pairs = keys.join(keys.toDF("other_id", "key"), "key").filter(
        F.col("id") < F.col("other_id")
    )
    other_candidates = candidates.select("id", "facts").toDF("other_id", "other")
    ranked_pairs = join_lookup(
        join_lookup(pairs, candidates, "id"), other_candidates, "other_id"
    ).select(
        "state",
        F.least("facts", "other").alias("slip"),
        F.greatest("facts", "other").alias("meant"),
    )
    typo, target = F.col("slip"), F.col("meant")
    zip_in_range = typo["zips"][1].between(
        target["zips"][0] - zip_margin, target["zips"][2] + zip_margin
    )
    meets_dominance = target["uses"] >= dominance * typo["uses"]
    return (
        ranked_pairs.filter(
            F.coalesce(zip_in_range, meets_dominance)
            & (meets_dominance | (typo["length"] > short_name))
        )
        .groupBy("state", typo["name"].alias("name"))
        .agg(F.max(target).alias("meant"))
        .select(
            "state",
            "name",
            target["name"].alias("target"),
            target["usual_city"].alias("meant_city"),
        )
    )


def _single_edit_keys(names: DataFrame) -> DataFrame:
    """Generate ``(id, key)`` blocking keys shared by names one insertion, substitution or transposition apart.

    Each key hashes the prefix and suffix around a letter, an insertion point, or an unordered pair of
    adjacent letters. Digits are never edited, since they distinguish numbered districts.
    """
    position = F.col("place")
    char = F.substring("name", position, 1)
    next_char = F.substring("name", position + 1, 1)

    def build_edit_key(edit_length: int, *extra_cols: Column) -> Column:
        return F.xxhash64(
            "state",
            F.left("name", position - 1),
            F.substr("name", position + edit_length),
            *extra_cols
        )

    is_editable = (char != "") & ~char.between("0", "9")
    transposition_key = build_edit_key(
        2, F.least(char, next_char), F.greatest(char, next_char)
    )
    is_transposable = (next_char != "") & (is_editable | ~next_char.between("0", "9"))
    keys = F.array_compact(
        F.array(
            build_edit_key(0),
            F.when(is_editable, build_edit_key(1)),
            F.when(is_transposable, transposition_key),
        )
    )
    positions = F.explode(F.sequence(F.lit(1), F.length("name") + 1))
    return names.withColumn("place", positions).select(
        "id", F.explode(keys).alias("key")
    )


def _resolve_typo_chains(typos: DataFrame) -> DataFrame:
    """Resolve each typo to its final target. Chains are acyclic, and each iteration halves their length."""
    while True:
        typos = materialize(typos)
        next_targets = typos.toDF("state", "target", "next_target", "next_city")
        joined = join_lookup(typos, next_targets, ["state", "target"], "left")
        if joined.filter(F.isnotnull("next_target")).isEmpty():
            return typos
        typos = joined.select(
            "state",
            "name",
            F.coalesce("next_target", "target").alias("target"),
            F.coalesce("next_city", "meant_city").alias("meant_city"),
        )
