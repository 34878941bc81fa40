"""DuckDB formulations of the name parsers and per-row ingest reports over the
input tables registered as views; used to test the Spark plans."""

from foodcomp.functions.text import WHITESPACE_CHARS, WS
from foodcomp.operators.ingest_sql import CORE_CTES, _DEC

_WS_LIT = "'" + WHITESPACE_CHARS + "'"
_NOT_WS = "[^" + WS[1:]

NAME_HIERARCHY_SQL = CORE_CTES + f""",
h0 AS (SELECT DISTINCT food_name AS n FROM clean WHERE food_name IS NOT NULL),
h1 AS (SELECT n, regexp_matches(n, '^＜[^＞]+＞') AS has_cat FROM h0),
h2 AS (SELECT n, CASE WHEN has_cat THEN regexp_extract(n, '^＜([^＞]+)＞', 1) END AS category,
              CASE WHEN has_cat THEN regexp_extract(n, '^＜[^＞]+＞{WS}*(.*)', 1) ELSE n END AS rest
       FROM h1),
h3 AS (SELECT *, regexp_matches(rest, '^[^［]*［[^\\]]*］') AS has_sub FROM h2)
SELECT n AS food_name, category,
       CASE WHEN has_sub THEN nullif(regexp_extract(rest, '(?s)^([^［]*)［([^\\]]*)］(.*)$', 2), '') END AS subcategory,
       CASE WHEN has_sub
            THEN nullif(trim(regexp_extract(rest, '(?s)^([^［]*)［([^\\]]*)］(.*)$', 1), {_WS_LIT}), '')
            ELSE nullif(regexp_extract(rest, '^({_NOT_WS}*)', 1), '') END AS base_name,
       CASE WHEN has_sub
            THEN nullif(trim(regexp_extract(rest, '(?s)^([^［]*)［([^\\]]*)］(.*)$', 3), {_WS_LIT}), '')
            ELSE nullif(regexp_extract(rest, '(?s)^{_NOT_WS}*{WS}+(.*)$', 1), '') END AS detail
FROM h3"""

NAME_PATH_SQL = CORE_CTES + f""",
p0 AS (SELECT DISTINCT food_name AS n FROM clean WHERE table_id = 'main' AND food_name IS NOT NULL),
p1 AS (SELECT n, CASE WHEN regexp_matches(n, '＜.+?＞') THEN regexp_extract(n, '＜(.+?)＞', 1) END AS subgroup,
              CASE WHEN regexp_matches(n, '＜.+?＞')
                   THEN trim(regexp_extract(n, '(?s)＜.+?＞(.*)$', 1), {_WS_LIT}) ELSE n END AS r1
       FROM p0),
p2 AS (SELECT n, subgroup,
              string_split(CASE WHEN regexp_matches(r1, '［.+?］')
                                THEN trim(regexp_extract(r1, '(?s)［.+?］(.*)$', 1), {_WS_LIT})
                                ELSE r1 END, '　') AS pieces
       FROM p1)
SELECT n AS food_name, subgroup, nullif(trim(pieces[1], {_WS_LIT}), '') AS category,
       nullif(trim(array_to_string(pieces[2:], '　'), {_WS_LIT}), '') AS item
FROM p2"""

NAME_FACETS_SQL = CORE_CTES + f""",
f0 AS (SELECT food_number, food_name AS n0 FROM master),
f1 AS (SELECT food_number, regexp_extract(n0, '＜(.+?)＞', 1) AS category,
              CASE WHEN regexp_extract(n0, '＜.+?＞', 0) <> ''
                   THEN replace(n0, regexp_extract(n0, '＜.+?＞', 0), '') ELSE n0 END AS n1 FROM f0),
f2 AS (SELECT food_number, category, regexp_extract(n1, '（(.+?)）', 1) AS subcategory,
              CASE WHEN regexp_extract(n1, '（.+?）', 0) <> ''
                   THEN replace(n1, regexp_extract(n1, '（.+?）', 0), '') ELSE n1 END AS n2 FROM f1),
f3 AS (SELECT food_number, category, subcategory, regexp_extract(n2, '［(.+?)］', 1) AS subgroup,
              CASE WHEN regexp_extract(n2, '［.+?］', 0) <> ''
                   THEN replace(n2, regexp_extract(n2, '［.+?］', 0), '') ELSE n2 END AS n3 FROM f2)
SELECT food_number, category, subcategory, subgroup,
       trim(regexp_replace(n3, '{WS}+', ' ', 'g'), {_WS_LIT}) AS base_name
FROM f3"""

EXTRACT_REMARKS_SQL = CORE_CTES + f""",
r0 AS (SELECT path, row_idx, food_number, trim(cells[remarks_col + 1], {_WS_LIT}) AS t
       FROM clean WHERE table_id = 'main'),
r1 AS (SELECT *, CASE WHEN starts_with(t, '(') AND ends_with(t, ')')
                      THEN trim(substring(t, 2, length(t) - 2), {_WS_LIT}) ELSE t END AS inner_text
       FROM r0
       WHERE t IS NOT NULL AND t NOT IN ('', '-', 'NaN', '*') AND lower(t) NOT IN ('tr', '(tr)'))
SELECT path, row_idx, food_number, inner_text AS remarks FROM r1
WHERE NOT regexp_full_match(inner_text, '{_DEC}')"""

HEADER_UNIT_MAP_SQL = CORE_CTES + f""",
u0 AS (SELECT path, unnest(generate_series(0, len(cells) - 1)) AS col_idx, cells
       FROM lr WHERE table_id = 'main' AND row_idx = 11),
u1 AS (SELECT path, col_idx::INT AS col_idx,
              translate(trim(cells[col_idx + 1], {_WS_LIT}), '…()） 　', '') AS unit FROM u0)
SELECT path, col_idx, unit FROM u1 WHERE unit <> '' AND unit NOT IN ('成分識別子', '単位')"""

ATTACH_GROUP_NAMES_SQL = CORE_CTES + """
SELECT c.path, c.row_idx, c.food_number, c.group_code, coalesce(g.group_name, '') AS group_name
FROM clean c LEFT JOIN food_groups g ON c.group_code = g.group_code"""

CONVERSION_SUMMARY_SQL = CORE_CTES + """,
paths AS (SELECT path, any_value(table_id) AS table_id,
                 count(*) FILTER (WHERE row_idx >= data_start) AS data_rows FROM lr GROUP BY path),
k AS (SELECT path, count(*) AS keyed_rows FROM clean GROUP BY path),
t AS (SELECT path, count(*) AS tag_columns FROM htm GROUP BY path),
f AS (SELECT path, count(*) AS facts FROM unpivoted GROUP BY path)
SELECT p.path, string_split(p.path, '/')[-1] AS file, p.table_id,
       coalesce(t.tag_columns, 0) AS tag_columns, p.data_rows, coalesce(k.keyed_rows, 0) AS keyed_rows,
       coalesce(f.facts, 0) AS facts
FROM paths p LEFT JOIN k USING (path) LEFT JOIN t USING (path) LEFT JOIN f USING (path)"""

INGEST_REJECTS_SQL = CORE_CTES + f"""
SELECT 'unknown_file' AS kind, path, NULL::INT AS row_idx, NULL::INT AS col_idx, NULL AS raw
FROM (SELECT DISTINCT path FROM sheet_rows) s
WHERE string_split(path, '/')[-1] NOT IN (SELECT file FROM sheet_layouts)
UNION ALL
SELECT 'no_key', path, row_idx, NULL, cells[key_cols['food_number'] + 1]
FROM lr WHERE row_idx >= data_start
  AND (trim(cells[key_cols['food_number'] + 1], {_WS_LIT}) IS NULL
       OR trim(cells[key_cols['food_number'] + 1], {_WS_LIT}) IN ('', 'nan'))
UNION ALL
SELECT 'no_name', path, row_idx, NULL, food_number FROM winners WHERE food_name IS NULL
UNION ALL
SELECT 'bad_cell', path, row_idx, col_idx, raw FROM typed
WHERE value IS NULL AND trim(raw, {_WS_LIT}) IS NOT NULL
  AND trim(raw, {_WS_LIT}) NOT IN ('', '-', 'NaN', '*', '…')"""

HEADER_MERGE_SQL = CORE_CTES + f""",
hm0 AS (SELECT path, row_idx, unnest(generate_series(0, len(cells) - 1))::INT AS col_idx, cells
        FROM lr WHERE table_id = 'main' AND row_idx BETWEEN 3 AND 12),
hm1 AS (SELECT path, col_idx,
               string_agg(trim(cells[col_idx + 1], {_WS_LIT}), ' ' ORDER BY row_idx) AS full_label
        FROM hm0 WHERE cells[col_idx + 1] IS NOT NULL GROUP BY path, col_idx),
hm2 AS (SELECT *, nullif(regexp_extract(full_label, '(μg|µg|mg|g|kJ|kcal|%)', 1), '') AS unit FROM hm1),
hm3 AS (SELECT path, col_idx, unit,
               nullif(trim(CASE WHEN unit IS NULL THEN full_label ELSE replace(full_label, unit, '') END,
                           {_WS_LIT}), '') AS label
        FROM hm2)
SELECT path, col_idx, label, unit, replace(replace(upper(label), '-', '_'), ' ', '_') AS component_id
FROM hm3"""

NAME_METADATA_LEGACY_SQL = CORE_CTES + f""",
lg0 AS (SELECT path, row_idx, trim(cells[key_cols['name'] + 1], {_WS_LIT}) AS n
        FROM lr WHERE table_id = 'main' AND row_idx >= data_start
          AND cells[key_cols['name'] + 1] IS NOT NULL),
lg1 AS (SELECT *, CASE WHEN contains(n, '］') THEN trim(string_split(n, '］')[-1], {_WS_LIT}) ELSE n END
                    AS tail,
               starts_with(n, '＜') AND contains(n, '＞') AS has_b
        FROM lg0),
lg2 AS (SELECT *, CASE WHEN has_b THEN trim(string_split(n, '＞')[-1], {_WS_LIT}) ELSE n END AS rest
        FROM lg1)
SELECT path, row_idx,
       CASE WHEN regexp_matches(n, '［.*?］') THEN regexp_extract(n, '［(.*?)］', 1) END AS group_a,
       string_split(tail, '　')[1] AS category_a, string_split(tail, '　')[2] AS item_a,
       CASE WHEN has_b THEN string_split(n, '＞')[1] || '＞' END AS subgroup_b,
       CASE WHEN starts_with(rest, '［') AND contains(rest, '］')
            THEN string_split(rest, '］')[1] || '］' END AS category_b,
       CASE WHEN starts_with(rest, '［') AND contains(rest, '］')
            THEN trim(string_split(rest, '］')[-1], {_WS_LIT}) ELSE rest END AS name_b
FROM lg2"""

JSONL_EXPORT_SQL = CORE_CTES + """
SELECT row_number() OVER (ORDER BY food_number) AS line_no, food_number, index_number, food_name,
       group_code, group_name
FROM winners"""

LOOKUP_NUTRIENT_DEFS_SQL = CORE_CTES + """,
req AS (SELECT tag FROM nutrient_labels UNION SELECT lower(tag) FROM nutrient_labels)
SELECT r.tag, d.tag IS NOT NULL AS found, d.table_id, d.label_jp, d.label_en, d.unit
FROM req r LEFT JOIN defs d ON r.tag = d.tag"""

BACKFILL_NAME_HIERARCHY_SQL = CORE_CTES + """
SELECT food_number, food_name,
       CASE WHEN base_name IS NOT NULL THEN category END AS category,
       CASE WHEN base_name IS NOT NULL THEN subcategory END AS subcategory, base_name,
       CASE WHEN base_name IS NOT NULL THEN detail END AS detail,
       CASE WHEN base_name IS NULL THEN 'rejected' ELSE 'updated' END AS status
FROM master"""

DICTIONARY_JSON_IO_SQL = HEADER_MERGE_SQL.replace(
    "SELECT path, col_idx, label, unit, replace(replace(upper(label), '-', '_'), ' ', '_') AS component_id\nFROM hm3",
    """SELECT path, col_idx, component_id, unit FROM (
  SELECT path, col_idx, unit, replace(replace(upper(label), '-', '_'), ' ', '_') AS component_id FROM hm3)
WHERE component_id IS NOT NULL
  AND component_id NOT IN ('group', 'food_number', 'index', 'edible_base', 'remarks')""")
