"""DuckDB reference queries for the load, export and merge jobs."""

from stallwatch.plans import reports_sql
from stallwatch.plans.shared_sql import ANCHOR_DATE_SQL, catalogue_after_changes_sql

_FIELD = r'("(?:[^"]|"")*"|[^",\r\n]*)'

# Parse each CSV line into `f`, a list of unquoted fields. `f` is null if the quoting is malformed.
SPLIT_LINES = f"""
SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?:{_FIELD},)+') THEN [
    CASE WHEN starts_with(raw, '"') THEN replace(raw[2:-2], '""', '"') ELSE raw END
    FOR raw IN regexp_extract_all(line_text || ',', '{_FIELD},', 1)
] END AS f
FROM csv_lines
"""

_CHECKS = {
    "TEXT": "true",
    "INT": "regexp_full_match(?, '-{0,1}[0-9]{1,9}')",
    "DECIMAL(18,2)": "regexp_full_match(?, '-{0,1}[0-9]{1,16}([.][0-9]{1,2}){0,1}')",
    "DATE": "regexp_full_match(?, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND coalesce(year(TRY_CAST(? AS DATE)), 0) > 0",
}

_FEEDS = {
    "sellers": "seller_id TEXT; seller_name TEXT; category TEXT; city TEXT; join_date DATE; account_tier TEXT; "
    "is_active INT",
    "seller_orders": "order_id TEXT; seller_id TEXT; order_date DATE; gmv DECIMAL(18,2); num_items INT; category TEXT",
    "order_returns": "return_id TEXT; order_id TEXT; seller_id TEXT; return_date DATE; return_reason TEXT",
    "product_listings": "listing_id TEXT; seller_id TEXT; product_name TEXT; category TEXT; "
    "listed_price DECIMAL(18,2); competitor_price DECIMAL(18,2)",
}


def validated_feed_sql(table: str) -> str:
    """Build a query for one feed's lines with their validation status and typed columns."""
    columns = [
        (f"f[{index}]", *column.split())
        for index, column in enumerate(_FEEDS[table].split(";"), start=1)
    ]
    is_valid = " AND ".join(
        f"({field} = '' OR {_CHECKS[dtype].replace('?', field)})"
        for field, _, dtype in columns
    )
    typed_columns = ", ".join(
        f"TRY_CAST(CASE WHEN status = 'ok' THEN nullif({field}, '') END AS {dtype}) AS {name}"
        for field, name, dtype in columns
    )
    header = ",".join(name for _, name, _ in columns)
    return f"""
    SELECT line_id, status, {typed_columns}
    FROM (
        SELECT *, CASE WHEN line_text IN ('', '{header}') THEN 'skipped'
                       WHEN len(f) IS DISTINCT FROM {len(columns)} THEN 'malformed'
                       WHEN f[1] = '' THEN 'missing_id'
                       WHEN {is_valid} THEN 'ok'
                       ELSE 'bad_value' END AS status
        FROM ({SPLIT_LINES}) WHERE table_name = '{table}'
    )
    """


def _latest_valid_rows_sql(table: str, key: str) -> str:
    return f"""
    SELECT * EXCLUDE (line_id, status) FROM ({validated_feed_sql(table)}) WHERE status = 'ok'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY {key})
    """


def _merged_table_cte(table: str) -> str:
    """Build a CTE that shadows `table` with its contents after the delivery is upserted."""
    column_names = [column.split()[0] for column in _FEEDS[table].split(";")]
    return f"""{table} AS MATERIALIZED (
    WITH delivered AS ({_latest_valid_rows_sql(table, column_names[0])})
    FROM delivered
    UNION SELECT {", ".join(column_names)} FROM main.{table} ANTI JOIN delivered USING ({column_names[0]})
    )"""


LOAD_MARKETPLACE_TABLES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS lines_read,
           count(*) FILTER (status = 'skipped') AS lines_skipped,
           count(*) FILTER (status NOT IN ('ok', 'skipped')) AS lines_rejected,
           count(*) FILTER (status = 'ok') AS rows_loaded,
           count(DISTINCT {columns.split()[0]}) AS distinct_ids
    FROM ({validated_feed_sql(table)})
    """ for table, columns in _FEEDS.items())

ORDERS_CSV_TYPED_READ = (
    f"SELECT * FROM ({validated_feed_sql('seller_orders')}) WHERE status <> 'skipped'"
)

CSV_SCHEMA_INFERENCE = f"""
WITH records AS (SELECT * FROM ({SPLIT_LINES}) WHERE line_text <> '' AND f IS NOT NULL),
headers AS (SELECT * FROM records QUALIFY line_id = min(line_id) OVER (PARTITION BY table_name)),
cells AS (
    SELECT h.table_name, place, h.f[place] AS column_name, r.f[place] AS cell
    FROM (SELECT *, generate_subscripts(f, 1) AS place FROM headers) h
    LEFT JOIN records r ON r.table_name = h.table_name AND len(r.f) = len(h.f) AND r.line_text <> h.line_text
), counts AS (
    SELECT table_name, place, column_name,
           count(*) FILTER (cell = '') AS empty_values,
           count(*) FILTER (cell <> '') AS filled_values,
           count(*) FILTER (cell <> '' AND NOT regexp_full_match(cell, '-?[0-9]+([.][0-9]+)?')) AS non_numeric_values,
           bool_or(contains(cell, '.') OR length(ltrim(cell, '-')) > 18) AS needs_double
    FROM cells GROUP BY ALL
)
SELECT table_name, place::INT AS column_position, column_name,
       CASE WHEN non_numeric_values > 0 OR filled_values = 0 THEN 'string'
            WHEN needs_double THEN 'double' ELSE 'bigint' END AS inferred_type,
       empty_values, filled_values, non_numeric_values
FROM counts
"""

LISTINGS_CSV_EXPORT = """
SELECT nullif(listing_id, '') AS listing_id, nullif(seller_id, '') AS seller_id,
       nullif(product_name, '') AS product_name, nullif(category, '') AS category, listed_price, competitor_price
FROM product_listings
"""

SELLER_MASTER_UPSERT = f"""
WITH delivered AS ({_latest_valid_rows_sql("sellers", "seller_id")}),
changed AS (SELECT * FROM delivered EXCEPT SELECT * FROM sellers)
SELECT *, CASE WHEN seller_id IN (SELECT seller_id FROM sellers) THEN 'updated' ELSE 'inserted' END AS outcome
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM sellers ANTI JOIN changed USING (seller_id)
"""

ORDERS_DELIVERY_MERGE = f"""
WITH delivered AS ({_latest_valid_rows_sql("seller_orders", "order_id")})
SELECT *, CASE WHEN order_id IN (SELECT order_id FROM seller_orders) THEN 'corrected' ELSE 'new' END AS origin
FROM delivered
UNION ALL
SELECT DISTINCT * EXCLUDE (recorded_at), 'history' FROM seller_orders ANTI JOIN delivered USING (order_id)
"""

LISTING_SNAPSHOT_UPSERT = catalogue_after_changes_sql("true")

MONTHLY_GMV_INCREMENTAL_MERGE = """
SELECT seller_id, strftime(order_date, '%Y-%m') AS order_month, count(*) AS order_rows,
       coalesce(sum(gmv), 0)::DOUBLE AS gmv, min(delivery) AS first_delivery, max(delivery) AS last_delivery
FROM (
    SELECT *, CASE WHEN recorded_at < '2024-05-01' THEN 1 WHEN recorded_at < '2024-06-01' THEN 2
                   WHEN recorded_at < '2024-07-01' THEN 3 ELSE 4 END AS delivery
    FROM seller_orders WHERE seller_id IS NOT NULL AND order_date IS NOT NULL
)
GROUP BY 1, 2
"""

DELIVERY_TO_REPORTS_RUN = f"""
WITH {", ".join(map(_merged_table_cte, _FEEDS))}
SELECT seller_id, {ANCHOR_DATE_SQL} AS anchor_date, revenue.category, gmv_last_30d, gmv_last_90d, gmv_prev_month,
       gmv_mom_change_pct, total_orders, total_returns, return_rate_pct, quality_returns, account_tier,
       total_listings, avg_listed_price, pct_priced_above_competitor, coalesce(half_year, 0)::DOUBLE AS gmv_six_months
FROM ({reports_sql.SELLER_GMV_SUMMARY}) revenue
JOIN ({reports_sql.SELLER_RETURN_RATES}) USING (seller_id)
JOIN ({reports_sql.SELLER_CATALOGUE_HEALTH}) USING (seller_id)
LEFT JOIN (
    SELECT seller_id, sum(gmv) AS half_year
    FROM seller_orders WHERE date_diff('month', order_date, {ANCHOR_DATE_SQL}) < 6 GROUP BY seller_id
) USING (seller_id)
"""
