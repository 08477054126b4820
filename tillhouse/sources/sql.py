"""Reference SQL (DuckDB) for parsing the shops' customer files, used to test the reader."""

from tillhouse.functions.sql import present
from tillhouse.operators.sql import CUSTOMER_RULES, apply_to_columns, statement
from tillhouse.sources.catalog import CUSTOMERS


def _split_fields(line: str) -> str:
    raw_fields = f"""regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    return (
        f"""[if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f) FOR f IN {raw_fields}]"""
    )


def _named_field(name: str) -> str:
    return present(f"fields[list_position(names, '{name}')]")


_MISSING_COLUMN_RULES = " ".join(
    f"WHEN NOT list_contains(names, '{name}') THEN 'Missing column from schema: {name}'"
    for name in ("customer_id", "customer_unique_id", "customer_state")
)

FILE_CTES = {
    "numbered_lines": """
        SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY row_id) AS line_no
        FROM customer_file_lines WHERE trim(line_text, ' ') <> ''""",
    "headers": f"""
        SELECT file_name, {_split_fields("regexp_replace(line_text, '^' || chr(65279), '')")} AS names
        FROM numbered_lines WHERE line_no = 1""",
    "file_records": f"""
        SELECT row_id, file_name, {apply_to_columns(_named_field, CUSTOMERS.columns)}, names
        FROM (SELECT *, {_split_fields("line_text")} AS fields FROM numbered_lines WHERE line_no > 1)
        JOIN headers USING (file_name)""",
    "judged_records": f"""
        SELECT *, CASE {_MISSING_COLUMN_RULES} {CUSTOMER_RULES} END AS quarantine_reason FROM file_records""",
}

SCAN_CSV = statement("SELECT * EXCLUDE (names) FROM file_records", FILE_CTES)
