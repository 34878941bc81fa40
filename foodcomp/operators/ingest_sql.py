"""DuckDB formulations of the ingest results, used to test the Spark plans.

Each constant is one self-contained SELECT over the input tables registered
as views under their own names (``sheet_rows``, ``sheet_layouts``,
``food_groups``, ``nutrient_labels``, ``basis_suffixes``). They restate the
rules independently of the DataFrame code: window functions for
first-occurrence, RE2 patterns, 1-based list access.
"""

from foodcomp.functions.text import DECIMAL_RE, WHITESPACE_CHARS, WS

# Literal of the Unicode white-space characters trimmed from texts.
_WS_LIT = "'" + WHITESPACE_CHARS + "'"
_DEC = DECIMAL_RE.strip("^$")

CORE_CTES = f"""
WITH lr AS (
  SELECT r.path, r.row_idx, r.cells, l.table_id, l.priority, l.table_name, l.id_row,
         l.data_start, l.key_cols, l.remarks_col
  FROM sheet_rows r JOIN sheet_layouts l
    ON string_split(r.path, '/')[-1] = l.file AND r.sheet = l.sheet
),
hdr_cells AS (
  SELECT path, table_id, priority, table_name, key_cols, remarks_col,
         unnest(generate_series(0, len(cells) - 1)) AS col_idx, cells
  FROM lr WHERE row_idx = id_row
),
htm AS (
  SELECT path, table_id, priority, table_name, col_idx::INT AS col_idx,
         trim(cells[col_idx + 1], {_WS_LIT}) AS tag
  FROM hdr_cells
  WHERE trim(cells[col_idx + 1], {_WS_LIT}) <> ''
    AND trim(cells[col_idx + 1], {_WS_LIT}) NOT IN ('成分識別子', '単位')
    AND NOT list_contains(map_values(key_cols), col_idx::INT)
    AND col_idx IS DISTINCT FROM remarks_col
),
dr AS (
  SELECT path, table_id, priority, row_idx, cells, remarks_col,
         trim(cells[key_cols['food_number'] + 1], {_WS_LIT}) AS fn_t,
         nullif(trim(cells[key_cols['index'] + 1], {_WS_LIT}), '') AS index_number,
         nullif(trim(cells[key_cols['name'] + 1], {_WS_LIT}), '') AS food_name,
         trim(cells[key_cols['group'] + 1], {_WS_LIT}) AS g_t
  FROM lr WHERE row_idx >= data_start
),
clean AS (
  SELECT path, table_id, priority, row_idx,
         CASE WHEN regexp_full_match(fn_t, '[0-9]+')
              THEN CASE WHEN ltrim(fn_t, '0') = '' THEN '0' ELSE ltrim(fn_t, '0') END
              ELSE fn_t END AS food_number,
         index_number, food_name,
         CASE WHEN regexp_full_match(g_t, '{_DEC}')
                   AND g_t::DOUBLE = floor(g_t::DOUBLE)
              THEN printf('%02d', g_t::DOUBLE::BIGINT) END AS group_code,
         cells, remarks_col
  FROM dr
  WHERE fn_t IS NOT NULL AND fn_t <> '' AND fn_t <> 'nan'
),
cells_raw AS (
  SELECT c.path, c.table_id, c.priority, c.row_idx, c.food_number, h.col_idx, h.tag,
         c.cells[h.col_idx + 1] AS raw, trim(c.cells[h.col_idx + 1], {_WS_LIT}) AS t
  FROM clean c JOIN htm h ON c.path = h.path
),
cells_u AS (
  SELECT *, CASE WHEN starts_with(t, '(') AND ends_with(t, ')')
                 THEN trim(substring(t, 2, length(t) - 2), {_WS_LIT}) ELSE t END AS u
  FROM cells_raw
),
typed AS (
  SELECT path, table_id, priority, row_idx, food_number, col_idx, tag, raw,
         CASE WHEN t IS NULL OR t IN ('', '-', 'NaN', '*', '…') THEN NULL
              WHEN lower(t) IN ('tr', '(tr)') THEN 0.0
              WHEN regexp_full_match(u, '{_DEC}') THEN u::DOUBLE END AS value,
         starts_with(t, '(') AND ends_with(t, ')') AS wrapped
  FROM cells_u
),
unpivoted AS (
  SELECT path, row_idx, col_idx, table_id, priority, food_number, tag, value,
         coalesce(wrapped, false) AS estimated
  FROM typed WHERE value IS NOT NULL
),
facts AS (
  SELECT food_number, tag, table_id, value, estimated FROM unpivoted
  QUALIFY row_number() OVER (PARTITION BY food_number, tag, table_id
                             ORDER BY path, row_idx, col_idx) = 1
),
winners AS (
  SELECT c.*, coalesce(g.group_name, '') AS group_name FROM clean c
  LEFT JOIN food_groups g ON c.group_code = g.group_code
  QUALIFY row_number() OVER (PARTITION BY food_number ORDER BY priority, path, row_idx) = 1
),
named AS (
  SELECT *, trim(food_name, {_WS_LIT}) AS n,
         regexp_matches(trim(food_name, {_WS_LIT}), '^＜[^＞]+＞') AS has_cat
  FROM winners WHERE food_name IS NOT NULL
),
named2 AS (
  SELECT *, CASE WHEN has_cat THEN regexp_extract(n, '^＜([^＞]+)＞', 1) END AS category,
         CASE WHEN has_cat THEN regexp_extract(n, '^＜[^＞]+＞{WS}*(.*)', 1) ELSE n END AS rest
  FROM named
),
named3 AS (
  SELECT *, regexp_matches(rest, '^[^［]*［[^\\]]*］') AS has_sub FROM named2
),
master AS (
  SELECT food_number, index_number, food_name, group_code, group_name, category,
         CASE WHEN has_sub THEN nullif(regexp_extract(rest, '(?s)^([^［]*)［([^\\]]*)］(.*)$', 2), '') END
           AS subcategory,
         CASE WHEN has_sub
              THEN nullif(trim(regexp_extract(rest, '(?s)^([^［]*)［([^\\]]*)］(.*)$', 1), {_WS_LIT}), '')
              ELSE nullif(regexp_extract(rest, '^([^{WS[1:-1]}]*)', 1), '') END AS base_name,
         CASE WHEN has_sub
              THEN nullif(trim(regexp_extract(rest, '(?s)^([^［]*)［([^\\]]*)］(.*)$', 3), {_WS_LIT}), '')
              ELSE nullif(regexp_extract(rest, '(?s)^[^{WS[1:-1]}]*{WS}+(.*)$', 1), '') END AS detail
  FROM named3
),
defs_first AS (
  SELECT tag, table_id, table_name, col_idx AS excel_col FROM htm
  QUALIFY row_number() OVER (PARTITION BY tag ORDER BY priority, path, col_idx) = 1
),
master_tags AS (
  SELECT tag, table_id, label_jp, label_en, unit FROM (
    SELECT l.tag || s.suffix AS tag, s.table_id, l.label_jp, l.label_en,
           coalesce(l.unit, s.unit_jp) AS unit
    FROM (SELECT DISTINCT * FROM nutrient_labels) l
    JOIN (SELECT DISTINCT * FROM basis_suffixes) s ON l.family = s.family
    WHERE l.tag <> 'AMMON-E' OR s.suffix = ''
    UNION ALL SELECT 'XN', 'amino2', 'XN', 'XN', ''
    UNION ALL SELECT 'XNA', 'amino2', 'XNA', 'XNA', ''
  ) x LEFT JOIN sheet_layouts p USING (table_id)
  QUALIFY row_number() OVER (PARTITION BY tag ORDER BY p.priority NULLS LAST, table_id,
                             label_jp, label_en, unit) = 1
),
defs AS (
  SELECT d.tag, d.table_id, d.table_name, coalesce(m.label_jp, d.tag) AS label_jp,
         coalesce(m.label_en, d.tag) AS label_en, coalesce(m.unit, '') AS unit,
         (row_number() OVER (PARTITION BY d.table_id ORDER BY d.excel_col, d.tag) - 1)::INT
           AS sort_order,
         d.excel_col
  FROM defs_first d LEFT JOIN master_tags m ON d.tag = m.tag
)
"""

HEADER_TAG_MAP_SQL = CORE_CTES + "SELECT path, table_id, col_idx, tag FROM htm"

CLEAN_FOOD_ROWS_SQL = CORE_CTES + """
SELECT path, table_id, priority, row_idx, food_number, index_number, food_name, group_code
FROM clean"""

NORMALIZE_CELLS_SQL = CORE_CTES + """
SELECT path, row_idx, col_idx, raw, value,
       value IS NOT NULL AND coalesce(wrapped, false) AS estimated
FROM typed"""

UNPIVOT_NUTRIENTS_SQL = CORE_CTES + """
SELECT path, row_idx, col_idx, table_id, priority, food_number, tag, value, estimated
FROM unpivoted"""

DEDUPE_FACTS_SQL = CORE_CTES + "SELECT * FROM facts"

MERGE_FOOD_MASTER_SQL = CORE_CTES + "SELECT * FROM master"

COLLECT_NUTRIENT_DEFS_SQL = CORE_CTES + "SELECT * FROM defs_first"

EXPAND_NUTRIENT_MASTER_SQL = CORE_CTES + "SELECT * FROM master_tags"

LABEL_DEFINITIONS_SQL = CORE_CTES + "SELECT * FROM defs"

RECORDS_PER_TABLE_SQL = CORE_CTES + """
SELECT table_id, count(*) AS records FROM facts GROUP BY table_id"""

GROUP_COUNTS_SQL = CORE_CTES + """
SELECT group_code, min(group_name) AS group_name, count(*) AS food_count
FROM master GROUP BY group_code"""

FOOD_NAME_CONFLICTS_SQL = CORE_CTES + """
SELECT food_number, list_sort(list_distinct(list(food_name))) AS names, count(*) AS rows,
       list_sort(list_distinct(list(table_id))) AS tables
FROM clean GROUP BY food_number
HAVING count(DISTINCT food_name) >= 2"""

TAG_COVERAGE_SQL = CORE_CTES + """
SELECT coalesce(d.tag, m.tag) AS tag, CASE WHEN m.tag IS NULL THEN 'missing' ELSE 'extra' END AS side
FROM defs_first d FULL OUTER JOIN master_tags m ON d.tag = m.tag
WHERE d.tag IS NULL OR m.tag IS NULL"""

EDITION_REVISIONS_SQL = CORE_CTES + """,
editions AS (
  SELECT table_id, food_number, tag, path, value, estimated FROM unpivoted
  QUALIFY row_number() OVER (PARTITION BY table_id, food_number, tag, path ORDER BY row_idx, col_idx) = 1
),
beside AS (
  SELECT *, lag(path) OVER w AS previous_path, lag(value) OVER w AS previous_value, lag(estimated) OVER w AS previous_estimated
  FROM editions WINDOW w AS (PARTITION BY table_id, food_number, tag ORDER BY path)
)
SELECT * FROM beside WHERE previous_path IS NOT NULL AND (value <> previous_value OR estimated <> previous_estimated)"""
