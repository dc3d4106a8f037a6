"""SQL fragments shared by the DuckDB statements of the named queries' results.

They mirror the Spark expressions: the number pattern, white-space stripping,
the item label rule and the modal-wave steps of the reshape.
"""

from itemwise.functions.numbers import MISSING_MARKERS, NUMBER_PATTERN

STRIP = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"

RESPONSE_COLUMNS = "row_no, table_name, id, item, resp, wave, rater, date, rt, cov_age, cov_group"


def strip_sql(c: str) -> str:
    return STRIP.format(c=c)


def num_sql(c: str = "resp") -> str:
    """DuckDB expression reading ``c`` as a number the way ``to_number`` does."""
    stripped = strip_sql(c)
    return (f"CASE WHEN regexp_matches({stripped}, '{NUMBER_PATTERN}') "
            f"THEN TRY_CAST({stripped} AS DOUBLE) END")


def missing_sql(c: str = "resp") -> str:
    """DuckDB test for null or a missing-answer marker."""
    markers = ", ".join(f"'{m}'" for m in MISSING_MARKERS)
    return f"({c} IS NULL OR upper({strip_sql(c)}) IN ({markers}))"


def label_sql(c: str = "item") -> str:
    """DuckDB expression for the matrix label of an item."""
    return f"CASE WHEN starts_with({c}, 'item_') THEN substr({c}, 6) ELSE {c} END"


def modal_rows_sql(refuse_dated: bool = False) -> str:
    """CTE chain: r (all rows + label, num), tw (modal wave), f (wave rows with an item),
    L (distinct labels per table), g (f with an id)."""
    refuse = ("\n    AND r.table_name NOT IN (SELECT table_name FROM r WHERE date IS NOT NULL)"
              if refuse_dated else "")
    return f"""WITH r AS (SELECT *, {label_sql()} AS label, {num_sql()} AS num FROM responses),
wc AS (SELECT table_name, wave, count(*) AS n FROM r WHERE wave IS NOT NULL GROUP BY ALL),
tw AS (SELECT table_name, wave AS target, n FROM (
         SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY n DESC, wave) AS rn FROM wc)
       WHERE rn = 1),
f AS (SELECT r.* FROM r LEFT JOIN tw USING (table_name)
      WHERE r.item IS NOT NULL AND (tw.target IS NULL OR r.wave = tw.target){refuse}),
L AS (SELECT table_name, count(DISTINCT label) AS nl FROM f GROUP BY 1),
g AS (SELECT * FROM f WHERE id IS NOT NULL),
d AS (SELECT g.table_name, g.id, count(g.num) AS response_count, count(g.num) / L.nl AS density
      FROM g JOIN L USING (table_name) GROUP BY g.table_name, g.id, L.nl)"""


STATS_COLUMNS = ["table", "n_responses", "n_participants", "n_items", "n_categories",
                 "responses_per_participant", "responses_per_item", "density", "variables",
                 "longitudinal"]
TAG_COLUMNS = ["table", "construct_type", "construct_name", "age_range",
               "child_age__for_child_focused_studies_", "sample", "item_format",
               "measurement_tool", "primary_language_s_", "n_categories"]
BIBLIO_COLUMNS = ["table", "Description", "Reference_x", "DOI__for_paper_", "URL__for_data_",
                  "Derived_License", "BibTex"]


def quoted(c: str) -> str:
    return '"' + c + '"'


def first_row_sql(table: str, columns: list[str]) -> str:
    """One row per lower-cased table: the smallest by all columns, nulls first."""
    order = ", ".join(f"{quoted(c)} NULLS FIRST" for c in columns)
    return (f"(SELECT * EXCLUDE (rn) FROM (SELECT *, lower(\"table\") AS k, row_number() OVER "
            f"(PARTITION BY lower(\"table\") ORDER BY {order}) AS rn FROM {table}) WHERE rn = 1)")


def na_null(c: str) -> str:
    return f"CASE WHEN {c} = 'NA' THEN NULL ELSE {c} END"


TEXT_KEYS_SQL = """(SELECT DISTINCT lower(left(name, length(name) - 7)) AS k FROM table_listing
     WHERE source = 'text' AND ends_with(name, '__items'))"""

# The catalog as a CTE named cat: one row per lower-cased main name.
CATALOG_CTE = f"""lm AS (SELECT lower(name) AS k, name, dataset AS source_dataset FROM (
        SELECT *, row_number() OVER (PARTITION BY lower(name) ORDER BY dataset_pos, name) AS rn
        FROM table_listing WHERE source = 'main') WHERE rn = 1),
st AS {first_row_sql('table_stats', STATS_COLUMNS)},
tg AS {first_row_sql('table_tags', TAG_COLUMNS)},
bb AS {first_row_sql('table_biblio', BIBLIO_COLUMNS)},
tx AS {TEXT_KEYS_SQL},
cat AS (SELECT lm.name, lm.source_dataset, st.n_responses, st.n_participants, st.n_items,
        coalesce(st.n_categories, tg.n_categories) AS n_categories,
        st.responses_per_participant, st.responses_per_item, st.density, st.variables,
        st.longitudinal,
        {na_null('tg.construct_type')} AS construct_type,
        {na_null('tg.construct_name')} AS construct_name,
        {na_null('tg.age_range')} AS age_range,
        {na_null('tg.child_age__for_child_focused_studies_')} AS child_age,
        {na_null('tg.sample')} AS sample,
        {na_null('tg.item_format')} AS item_format,
        {na_null('tg.measurement_tool')} AS measurement_tool,
        {na_null('tg.primary_language_s_')} AS language,
        bb."Description" AS description, bb."Reference_x" AS reference,
        bb."DOI__for_paper_" AS doi, bb."URL__for_data_" AS url,
        bb."Derived_License" AS license, bb."BibTex" AS bibtex,
        tx.k IS NOT NULL AS has_item_text
      FROM lm LEFT JOIN st USING (k) LEFT JOIN tg USING (k) LEFT JOIN bb USING (k)
      LEFT JOIN tx USING (k))"""


def tokens_sql(c: str, sep: str = ",", lower: bool = False) -> str:
    """DuckDB list of stripped, non-empty tokens of ``c`` split on regex ``sep``."""
    item = "lower(" + strip_sql("x") + ")" if lower else strip_sql("x")
    return (f"list_filter(list_transform(string_split_regex({c}, '{sep}'), lambda x: {item}), "
            f"lambda x: x <> '')")
