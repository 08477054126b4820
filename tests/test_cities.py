from tests.support import RawRows, customer, seller, values
from tillhouse.operators.star import DerivedStarSchema, build_archive_star
from tillhouse.quality.cities import merge_city_spellings


def test_merges_spelling_variants_but_not_distinct_cities(spark):
    # Synthetic cities with deliberate typos, as (spelling, state, zip prefix, customer count).
    addresses = [
        ("são brano", "SP", "1000", 9),
        ("sao brano", "SP", "1001", 2),
        ("sa\u0303o  brano", "SP", None, 1),
        ("são brano, centro", "SP", "1002", 12),
        ("são bano", "SP", "1003", 1),
        ("são barno", "SP", None, 1),
        ("são bruno", "SP", "9000", 1),
        ("sao brano", "RJ", "1000", 1),
        ("vila 2a zona", "SP", "2000", 9),
        ("vila 3a zona", "SP", "2001", 1),
        ("??", "SP", "1000", 1),
        ("ab" * 100, "AM", "1000", 9),
        ("ab" * 99 + "ac", "AM", "1000", 1),
        ("новград", "AM", "1000", 9),
        ("новгрод", "AM", "1000", 3),
        ("навгрод", "AM", "1000", 2),
        ("навгрот", "AM", "1000", 1),
        ("ita", "AM", "1000", 9),
        ("itu", "AM", "1000", 8),
        ("ica", "AM", "1000", 1),
    ]
    customers = [
        customer(
            f"{city}{state}{i}",
            state=state,
            city=city,
            customer_zip_code_prefix=zip_prefix,
        )
        for city, state, zip_prefix, count in addresses
        for i in range(count)
    ]
    star = DerivedStarSchema(
        RawRows(
            spark, customers=customers, sellers=[seller(state="SP", city="SÃO-BRANO")]
        )
    )
    assert {row[:2]: row[2:4] for row in values(merge_city_spellings(star))} == {
        ("SP", "São Brano"): ("São Brano", "canonical"),
        ("SP", "Sao Brano"): ("São Brano", "variant"),
        ("SP", "Sa\u0303O  Brano"): ("São Brano", "variant"),
        ("SP", "São-Brano"): ("São Brano", "variant"),
        ("SP", "São Brano, Centro"): ("São Brano", "district"),
        ("SP", "São Bano"): ("São Brano", "slip"),
        ("SP", "São Barno"): ("São Brano", "slip"),
        ("SP", "São Bruno"): ("São Bruno", "canonical"),
        ("RJ", "Sao Brano"): ("Sao Brano", "canonical"),
        ("SP", "Vila 2A Zona"): ("Vila 2A Zona", "canonical"),
        ("SP", "Vila 3A Zona"): ("Vila 3A Zona", "canonical"),
        ("SP", "??"): ("??", "canonical"),
        ("AM", "Ab" + "ab" * 99): ("Ab" + "ab" * 99, "canonical"),
        ("AM", "Ab" + "ab" * 98 + "ac"): ("Ab" + "ab" * 99, "slip"),
        ("AM", "Новград"): ("Новград", "canonical"),
        **{
            ("AM", typo): ("Новград", "slip")
            for typo in ("Новгрод", "Навгрод", "Навгрот")
        },
        ("AM", "Ita"): ("Ita", "canonical"),
        ("AM", "Itu"): ("Itu", "canonical"),
        ("AM", "Ica"): ("Ita", "slip"),
    }


def test_every_address_is_covered_and_canonical_names_map_to_themselves(
    spark, sample_archive, odd_archive
):
    for data_dir in (sample_archive, odd_archive):
        star = build_archive_star(spark, data_dir)
        rows = merge_city_spellings(star).collect()
        canonical = {(row.state, row.city): row.canonical_city for row in rows}
        assert len(canonical) == len(rows)
        assert all(
            canonical[row.state, row.canonical_city] == row.canonical_city
            for row in rows
        )
        assert (
            sum(row.customer_count for row in rows)
            == star.customers.filter("customer_city <> ''").count()
        )
