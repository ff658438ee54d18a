"""Reference SQL (DuckDB dialect) for the typed transaction table.

`TYPED_TRANSACTIONS_SQL` states the table in plain SQL over the
`topic_messages` view; the aggregate queries build on it through
`with_typed`.  Tests run both sides and compare the results.
"""

TYPED_TRANSACTIONS_CTE = r"""
msg AS (
  SELECT topic, "partition", "offset", any_value("timestamp") AS msg_ts, any_value(value) AS value
  FROM topic_messages GROUP BY ALL
), txt AS (
  SELECT topic, "partition", "offset", msg_ts, TRY(decode(value)) AS s FROM msg WHERE value IS NOT NULL
), obj AS (
  SELECT * FROM txt WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT'
), fld AS (
  SELECT topic, "partition", "offset", msg_ts,
    list_transform(['Account Type','Account Number','Transaction Date','Cheque Number',
                    'Description 1','Description 2','CAD$','USD$'],
      lambda k: CASE json_type(json_extract(s, '$."' || k || '"'))
             WHEN 'VARCHAR' THEN json_extract_string(s, '$."' || k || '"')
             WHEN 'NULL' THEN NULL
             WHEN 'BIGINT' THEN CAST(CAST(json_extract(s, '$."' || k || '"') AS DOUBLE) AS VARCHAR)
             WHEN 'UBIGINT' THEN CAST(CAST(json_extract(s, '$."' || k || '"') AS DOUBLE) AS VARCHAR)
             WHEN 'DOUBLE' THEN CAST(CAST(json_extract(s, '$."' || k || '"') AS DOUBLE) AS VARCHAR)
             ELSE CAST(json_extract(s, '$."' || k || '"') AS VARCHAR) END) AS f
  FROM obj
), typed AS (
  SELECT topic, "partition", "offset", msg_ts,
    nullif(f[1], '') AS account_type,
    nullif(f[2], '') AS account_number,
    CASE WHEN regexp_full_match(f[3], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(TRY_STRPTIME(f[3], '%m/%d/%Y') AS DATE) END AS txn_date,
    nullif(f[4], '') AS cheque_number,
    nullif(f[5], '') AS merchant,
    nullif(f[6], '') AS memo,
    CASE WHEN regexp_full_match(regexp_replace(f[7], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(f[7], '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS amount_cad,
    CASE WHEN regexp_full_match(regexp_replace(f[8], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(f[8], '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS amount_usd
  FROM fld
), usable AS (
  SELECT * FROM typed WHERE account_number IS NOT NULL AND txn_date IS NOT NULL AND amount_cad IS NOT NULL
)"""


def utf8_text_sql(value: str) -> str:
    """DuckDB expression: message bytes as text, each non-ASCII byte of an invalid
    value shown as U+FFFD (exact for values whose only non-ASCII bytes are invalid)."""
    return (
        f"coalesce(TRY(decode({value})), array_to_string(list_transform(range(1, octet_length({value}) + 1), "
        f"lambda i: CASE WHEN CAST('0x' || substr(hex({value}), 2 * i - 1, 2) AS INTEGER) < 128 "
        f"THEN chr(CAST('0x' || substr(hex({value}), 2 * i - 1, 2) AS INTEGER)) ELSE chr(65533) END), ''))"
    )


def with_typed(select_sql: str) -> str:
    """Prefix a SELECT over `typed` / `usable` with the typed-table CTEs."""
    return "WITH " + TYPED_TRANSACTIONS_CTE + "\n" + select_sql


TYPED_TRANSACTIONS_SQL = with_typed("SELECT * FROM typed")
