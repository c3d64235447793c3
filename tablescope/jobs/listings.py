"""Jobs over the ``listings`` table: the dataset users profile, chart and filter.

Each ``*_job(spark, base_dir)`` runs one analysis with the parameters the
exploration screens use.  The ``*_SQL`` constants state the same results in
plain SQL over a view named ``listings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescope.operators import charts, cleaning, correlation, filters, profiling, rows
from tablescope.sources.tables import read_saved_csv, read_table, run_folder, write_csv, write_result

# Row order used wherever "first rows" matter: listing key, then load time.
LISTING_ORDER = ["listing_id", "loaded_at"]
# The same order made total: rows tied on the key are ordered by their other
# columns, so repeated keys give the same first rows on every run.
FULL_LISTING_ORDER = LISTING_ORDER + [
    "agent_id", "city", "district", "property_type", "listed_at", "price", "area_sqm", "rooms", "has_garage",
    "is_featured", "energy_label", "rating", "build_year", "status", "description",
]
_FULL_ORDER_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in FULL_LISTING_ORDER)


def listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "listings")


# NaN counts as NULL in every statistic; this view applies that rule.
_NAN_FREE_LISTINGS = """
    SELECT * REPLACE (
        CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
        CASE WHEN isnan(area_sqm) THEN NULL ELSE area_sqm END AS area_sqm,
        CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating)
    FROM listings
"""

# ---------------------------------------------------------------- frequencies

CITY_VALUE_COUNTS_SQL = """
SELECT city AS value, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, city) AS INTEGER) AS rank
FROM listings WHERE city IS NOT NULL GROUP BY city
"""


def value_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of every city, most frequent first."""
    return charts.value_counts(listings(spark, base_dir), "city")


MULTI_VALUE_COUNTS_SQL = """
WITH long AS (
    SELECT 'property_type' AS "column", property_type AS value FROM listings
    UNION ALL SELECT 'status', status FROM listings
    UNION ALL SELECT 'energy_label', energy_label FROM listings
    UNION ALL SELECT 'city', city FROM listings),
freq AS (SELECT "column", value, count(*) AS count FROM long WHERE value IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY "column" ORDER BY count DESC, value) AS INTEGER) AS rank FROM freq)
SELECT "column", rank, value, count FROM ranked WHERE rank <= 10
"""


def multi_value_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten values of property type, status, energy label and city."""
    return charts.multi_value_counts(
        listings(spark, base_dir), ["property_type", "status", "energy_label", "city"], k=10
    )


def _binned_sql(columns: list[str], bins: int) -> str:
    long = " UNION ALL ".join(f"SELECT '{c}' AS \"column\", {c} AS v FROM clean" for c in columns)
    return f"""
WITH clean AS ({_NAN_FREE_LISTINGS}),
long AS (SELECT * FROM ({long}) WHERE v IS NOT NULL),
b AS (SELECT "column", count(*) AS m,
        CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
        CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
      FROM long GROUP BY "column"),
w AS (SELECT "column", m, lo, (hi - lo) / {bins} AS w FROM b),
f AS (SELECT long."column", long.v, w.lo, w.w, floor((long.v - w.lo) / w.w) AS b0 FROM long JOIN w USING ("column")),
binned AS (
    SELECT "column", least(greatest(CASE WHEN v < lo + b0 * w THEN b0 - 1
                                         WHEN v >= lo + (b0 + 1) * w THEN b0 + 1 ELSE b0 END, 0), {bins - 1}) AS bin
    FROM f),
counts AS (SELECT "column", bin, count(*) AS count FROM binned GROUP BY ALL),
grid AS (SELECT "column", m, lo, w, CAST(unnest(range(0, {bins})) AS BIGINT) AS bin FROM w)
SELECT grid."column", CAST(grid.bin AS INTEGER) AS bin, lo + grid.bin * w AS lo, lo + (grid.bin + 1) * w AS hi,
       coalesce(counts.count, 0) AS count, coalesce(counts.count, 0) / (m * w) AS density
FROM grid LEFT JOIN counts ON grid."column" = counts."column" AND grid.bin = counts.bin
"""


PRICE_HISTOGRAM_SQL = f"""
SELECT bin, lo, hi, count FROM ({_binned_sql(["price"], 20)})
"""


def histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty equal-width bins of the asking price."""
    return charts.histogram(listings(spark, base_dir), "price", bins=20)


DENSITY_SQL = _binned_sql(["price", "area_sqm", "rating"], 30)


def density_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thirty-bin density curves of price, floor area and rating."""
    return charts.density(listings(spark, base_dir), ["price", "area_sqm", "rating"], bins=30)


PRICE_BY_CITY_AND_TYPE_SQL = f"""
SELECT city AS x, property_type AS color, sum(price) AS total, count(*) AS rows
FROM ({_NAN_FREE_LISTINGS}) WHERE city IS NOT NULL GROUP BY ALL
"""


def grouped_sum_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total price per city, split by property type."""
    return charts.grouped_sum(listings(spark, base_dir), "city", "price", "property_type")


CITY_SHARES_SQL = """
WITH freq AS (SELECT city AS value, count(*) AS count FROM listings WHERE city IS NOT NULL GROUP BY city),
ranked AS (SELECT *, row_number() OVER (ORDER BY count DESC, value) AS r, count(*) OVER () AS ndv FROM freq),
kept AS (SELECT value, count FROM ranked WHERE ndv <= 15 OR r <= 10)
SELECT value, count, 100.0 * count / sum(count) OVER () AS share FROM kept
"""


def category_shares_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pie slices of listings by city (ten largest when there are many)."""
    return charts.category_shares(listings(spark, base_dir), "city", top_n=10, max_categories=15)


def _box_sql(group_col: str, k: int) -> str:
    return f"""
WITH clean AS ({_NAN_FREE_LISTINGS}),
rows_ AS (SELECT {group_col} AS grp, price AS v, listing_id FROM clean WHERE price IS NOT NULL AND {group_col} IS NOT NULL),
sizes AS (SELECT grp, count(*) AS n FROM rows_ GROUP BY grp),
kept AS (SELECT grp FROM sizes ORDER BY n DESC, grp LIMIT {k}),
r AS (SELECT * FROM rows_ WHERE grp IN (SELECT grp FROM kept)),
q AS (SELECT grp, count(*) AS count, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM r GROUP BY grp),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q),
w AS (SELECT f.grp, min(CASE WHEN v >= lf THEN v END) AS lower_whisker, max(CASE WHEN v <= hf THEN v END) AS upper_whisker
      FROM r JOIN f USING (grp) GROUP BY f.grp),
stats AS (
    SELECT f.grp, count, q1, median, q3, lower_whisker, upper_whisker,
           (SELECT count(*) FROM r WHERE r.grp = f.grp AND (r.v < w.lower_whisker OR r.v > w.upper_whisker)) AS outliers
    FROM f JOIN w USING (grp))
"""


PRICE_BOX_BY_TYPE_SQL = _box_sql("property_type", 10) + """
SELECT grp AS "group", count, q1, median, q3, lower_whisker, upper_whisker, outliers FROM stats
"""


def box_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of price per property type."""
    return charts.box_stats(listings(spark, base_dir), "price", "property_type", k=10)


PRICE_BOX_OUTLIERS_SQL = _box_sql("property_type", 10) + """
SELECT r.grp AS "group", r.listing_id, r.v AS price
FROM r JOIN stats USING (grp) WHERE r.v < stats.lower_whisker OR r.v > stats.upper_whisker
"""


def box_outliers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings priced beyond the whiskers of their property type."""
    return charts.box_outliers(listings(spark, base_dir), "price", "property_type", k=10, keep=["listing_id"])


TYPE_BY_LABEL_PCT_SQL = """
WITH rt AS (SELECT property_type AS v FROM listings WHERE property_type IS NOT NULL GROUP BY v ORDER BY count(*) DESC, v LIMIT 8),
ct AS (SELECT energy_label AS v FROM listings WHERE energy_label IS NOT NULL GROUP BY v ORDER BY count(*) DESC, v LIMIT 8),
counts AS (SELECT property_type AS row_value, energy_label AS col_value, count(*) AS n FROM listings
           WHERE property_type IN (SELECT v FROM rt) AND energy_label IN (SELECT v FROM ct) GROUP BY ALL),
grid AS (SELECT rt.v AS row_value, ct.v AS col_value FROM rt, ct),
j AS (SELECT grid.row_value, grid.col_value, coalesce(n, 0) AS count FROM grid LEFT JOIN counts USING (row_value, col_value))
SELECT row_value, col_value, count,
       CASE WHEN sum(count) OVER (PARTITION BY row_value) > 0
            THEN 100.0 * count / sum(count) OVER (PARTITION BY row_value) END AS pct
FROM j
"""


def crosstab_pct_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row percentages of property type against energy label."""
    return charts.crosstab_pct(listings(spark, base_dir), "property_type", "energy_label", k=8)


DAILY_MEAN_PRICE_SQL = f"""
WITH clean AS ({_NAN_FREE_LISTINGS}),
t AS (SELECT listed_at, price FROM clean WHERE listed_at IS NOT NULL),
daily AS (SELECT CAST(listed_at AS DATE) AS day, avg(price) AS mean FROM t GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series(CAST(min(listed_at) AS DATE), CAST(max(listed_at) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day FROM t)
SELECT days.day, daily.mean FROM days LEFT JOIN daily USING (day)
"""


def time_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily mean price over the listing dates; empty days are gaps."""
    return charts.time_series(listings(spark, base_dir), "listed_at", "price")


MONTHLY_LISTINGS_SQL = """
SELECT strftime(listed_at, '%Y-%m') AS month, count(*) AS count
FROM listings WHERE listed_at IS NOT NULL GROUP BY ALL
"""


def monthly_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings per calendar month of the listing date."""
    return charts.monthly_counts(listings(spark, base_dir), "listed_at")


# -------------------------------------------------------------------- cleaning

_NUMERIC_COLUMNS = ["listing_id", "agent_id", "price", "area_sqm", "rooms", "has_garage", "rating", "build_year"]


def _median_fill_sql(source: str) -> str:
    """One row of median fill values; NULL where the missing share is not in (0, 30)."""
    checks = ",\n".join(
        f"CASE WHEN 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) > 0 "
        f"AND 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) < 30 THEN median({c}) END AS f_{c}"
        for c in _NUMERIC_COLUMNS
    )
    return f"SELECT {checks} FROM ({source})"


_DOUBLE_COLUMNS = ["price", "area_sqm", "rating"]


def _nan_free(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in _DOUBLE_COLUMNS else c


def _median_filled(c: str, fills: str = "fills") -> str:
    """A column with its median filled in, as double, where the gate allows."""
    return (
        f"CASE WHEN {fills}.f_{c} IS NOT NULL THEN coalesce(CAST({_nan_free(c)} AS DOUBLE), {fills}.f_{c}) "
        f"ELSE CAST({c} AS DOUBLE) END AS {c}"
    )


IMPUTE_MEDIAN_SQL = f"""
WITH fills AS (SELECT * FROM ({_median_fill_sql(_NAN_FREE_LISTINGS)}) LIMIT 1)
SELECT l.listing_id, {_median_filled("agent_id")}, city, district, property_type, listed_at, loaded_at,
       {_median_filled("price")}, {_median_filled("area_sqm")}, {_median_filled("rooms")},
       {_median_filled("has_garage")}, is_featured, energy_label,
       CASE WHEN fills.f_rating IS NOT NULL THEN coalesce({_nan_free("rating")}, fills.f_rating) ELSE rating END AS rating,
       {_median_filled("build_year")}, status, description
FROM listings l, fills
"""


def impute_median_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill numeric gaps with the column median where under 30% is missing."""
    return cleaning.impute_median(listings(spark, base_dir))


def _mode_sql(c: str) -> str:
    return (
        f"(SELECT {c} FROM listings WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"
    )


def _mode_fill(c: str) -> str:
    share = f"(SELECT 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) FROM listings)"
    return f"CASE WHEN {share} > 0 AND {share} < 30 THEN coalesce({c}, {_mode_sql(c)}) ELSE {c} END AS {c}"


IMPUTE_MODE_SQL = f"""
SELECT listing_id, agent_id, {_mode_fill("city")}, {_mode_fill("district")}, {_mode_fill("property_type")},
       {_mode_fill("listed_at")}, {_mode_fill("loaded_at")}, price, area_sqm, rooms, has_garage,
       {_mode_fill("is_featured")}, {_mode_fill("energy_label")}, rating, build_year,
       {_mode_fill("status")}, {_mode_fill("description")}
FROM listings
"""


def impute_mode_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill gaps of text, time and flag columns with their most frequent value."""
    return cleaning.impute_mode(listings(spark, base_dir))


def _clip_sql(source: str) -> str:
    fences = ",\n".join(
        f"quantile_cont({c}, 0.25) AS q1_{c}, quantile_cont({c}, 0.75) AS q3_{c}" for c in _NUMERIC_COLUMNS
    )

    def clip(c: str) -> str:
        lo = f"(q1_{c} - 1.5 * (q3_{c} - q1_{c}))"
        hi = f"(q3_{c} + 1.5 * (q3_{c} - q1_{c}))"
        v = f"CAST({c} AS DOUBLE)"
        return f"CASE WHEN {v} < {lo} THEN {lo} WHEN {v} > {hi} THEN {hi} ELSE {v} END AS {c}"

    return f"""
WITH src AS ({source}),
f AS (SELECT {fences} FROM src)
SELECT {clip("listing_id")}, {clip("agent_id")}, city, district, property_type, listed_at, loaded_at,
       {clip("price")}, {clip("area_sqm")}, {clip("rooms")}, {clip("has_garage")}, is_featured, energy_label,
       {clip("rating")}, {clip("build_year")}, status, description
FROM src, f
"""


CLIP_OUTLIERS_SQL = _clip_sql(_NAN_FREE_LISTINGS)


def clip_outliers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cap every numeric column to its Tukey fences."""
    return cleaning.clip_outliers(listings(spark, base_dir))


def clip_outliers_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cap numeric columns to fences from sketch quartiles."""
    return cleaning.clip_outliers(listings(spark, base_dir), approx=True)


def _filled_listings_sql() -> str:
    """Listings after median and mode filling, numeric columns as double."""
    return f"""
WITH fills AS ({_median_fill_sql(_NAN_FREE_LISTINGS)})
SELECT {_median_filled("listing_id")}, {_median_filled("agent_id")},
    {_mode_fill("city")}, {_mode_fill("district")}, {_mode_fill("property_type")},
    {_mode_fill("listed_at")}, {_mode_fill("loaded_at")},
    {_median_filled("price")}, {_median_filled("area_sqm")}, {_median_filled("rooms")}, {_median_filled("has_garage")},
    {_mode_fill("is_featured")}, {_mode_fill("energy_label")},
    {_median_filled("rating")}, {_median_filled("build_year")},
    {_mode_fill("status")}, {_mode_fill("description")}
FROM listings, fills
"""


CLEANED_LISTINGS_SQL = _clip_sql(_filled_listings_sql())


def clean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and mode filling, date conversion by sample, outlier capping;
    the cleaned table is written and the written copy returned."""
    cleaned = cleaning.clean(listings(spark, base_dir), LISTING_ORDER)
    return write_result(cleaned, "listings_cleaned")


def cleaned_csv_reload_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned table saved as CSV and read back from the saved files."""
    cleaned = cleaning.clean(listings(spark, base_dir), LISTING_ORDER)
    path = run_folder(spark, "listings_cleaned_csv")
    write_csv(cleaned, path)
    return read_saved_csv(spark, path, cleaned.schema)


# ------------------------------------------------------------------ profiling


def infer_roles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The semantic role of every column."""
    return profiling.infer_roles(listings(spark, base_dir))


def _column_counts_sql() -> str:
    parts = []
    cols = [
        "listing_id", "agent_id", "city", "district", "property_type", "listed_at", "loaded_at", "price",
        "area_sqm", "rooms", "has_garage", "is_featured", "energy_label", "rating", "build_year", "status",
        "description",
    ]
    for i, c in enumerate(cols):
        parts.append(
            f"SELECT '{c}' AS \"column\", {i} AS position, count(*) FILTER (WHERE {c} IS NULL) AS missing_count, "
            f"count(DISTINCT {c}) AS unique_count, count(*) AS n FROM clean"
        )
    union = " UNION ALL ".join(parts)
    return f"""
WITH clean AS ({_NAN_FREE_LISTINGS}), c AS ({union})
SELECT "column", CAST(position AS INTEGER) AS position, missing_count,
       CASE WHEN n > 0 THEN 100.0 * missing_count / n END AS missing_pct, unique_count,
       CASE WHEN n > 0 THEN 100.0 * unique_count / n END AS unique_pct
FROM c
"""


COLUMN_COUNTS_SQL = _column_counts_sql()


def column_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing and distinct counts and shares of every column."""
    return profiling.column_counts(listings(spark, base_dir))


def column_counts_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing counts with sketch distinct counts (exact for small counts)."""
    return profiling.column_counts_approx(listings(spark, base_dir))


def _numeric_summary_sql() -> str:
    # Spread statistics use values shifted by the column minimum, which keeps
    # them exact for large values such as ids.
    cols = ["listing_id", "agent_id", "price", "area_sqm", "rooms", "has_garage", "is_featured", "rating", "build_year"]
    parts = []
    for c in cols:
        v = f"CAST({c} AS DOUBLE)"
        d = f"({v} - (SELECT min({v}) FROM clean))"
        parts.append(
            f"SELECT '{c}' AS \"column\", count({v}) AS count, min({v}) AS min, max({v}) AS max, avg({v}) AS mean, "
            f"median({v}) AS median, stddev_samp({d}) AS std, "
            f"CASE WHEN count({v}) <= 3 THEN NULL WHEN stddev_pop({d}) = 0 THEN 0.0 ELSE skewness({d}) END AS skew "
            f"FROM clean"
        )
    return f"WITH clean AS ({_NAN_FREE_LISTINGS}) " + " UNION ALL ".join(parts)


NUMERIC_SUMMARY_SQL = _numeric_summary_sql()


def numeric_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, min, max, mean, median, std and skew of every numeric column."""
    return profiling.numeric_summary(listings(spark, base_dir)).drop("position")


def _quartiles_sql() -> str:
    parts = [
        f"SELECT '{c}' AS \"column\", min({c}) AS min, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, "
        f"quantile_cont({c}, 0.75) AS q3, max({c}) AS max FROM clean"
        for c in ["price", "area_sqm", "rating"]
    ]
    return f"WITH clean AS ({_NAN_FREE_LISTINGS}) " + " UNION ALL ".join(parts)


QUARTILES_SQL = _quartiles_sql()


def quartiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-number summary of price, floor area and rating."""
    return profiling.quartiles(listings(spark, base_dir), ["price", "area_sqm", "rating"])


def quartiles_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch five-number summary of price, floor area and rating."""
    return profiling.quartiles(listings(spark, base_dir), ["price", "area_sqm", "rating"], approx=True)


TOP_VALUES_SQL = """
WITH long AS (
    SELECT 'city' AS "column", city AS value FROM listings
    UNION ALL SELECT 'district', district FROM listings
    UNION ALL SELECT 'property_type', property_type FROM listings
    UNION ALL SELECT 'listed_at', strftime(listed_at, '%Y-%m-%d %H:%M:%S') FROM listings
    UNION ALL SELECT 'loaded_at', strftime(loaded_at, '%Y-%m-%d %H:%M:%S') FROM listings
    UNION ALL SELECT 'energy_label', energy_label FROM listings
    UNION ALL SELECT 'status', status FROM listings
    UNION ALL SELECT 'description', description FROM listings),
freq AS (SELECT "column", value, count(*) AS count FROM long WHERE value IS NOT NULL GROUP BY ALL),
small AS (SELECT "column" FROM freq GROUP BY "column" HAVING count(*) < 30),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY "column" ORDER BY count DESC, value) AS INTEGER) AS rank
           FROM freq WHERE "column" IN (SELECT "column" FROM small))
SELECT "column", rank, value, count FROM ranked WHERE rank <= 5
"""


def top_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five most frequent values of each low-cardinality text or time column."""
    return profiling.top_values(listings(spark, base_dir), k=5, max_ndv=30)


FREQUENCY_SUMMARY_SQL = """
WITH long AS (
    SELECT 'city' AS "column", city AS value FROM listings
    UNION ALL SELECT 'status', status FROM listings
    UNION ALL SELECT 'property_type', property_type FROM listings),
freq AS (SELECT "column", value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL),
agg AS (SELECT "column", count(*) AS ndv,
               arg_min(value, (-n, value)) AS most_common, max(n) AS most_common_count,
               arg_min(value, (n, value)) AS least_common, min(n) AS least_common_count
        FROM freq GROUP BY "column")
SELECT "column", ndv, most_common, most_common_count,
       CASE WHEN ndv > 1 THEN least_common END AS least_common,
       CASE WHEN ndv > 1 THEN least_common_count END AS least_common_count
FROM agg
"""


def frequency_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct count, most and least common value of city, status and type."""
    return profiling.frequency_summary(listings(spark, base_dir), ["city", "status", "property_type"])


DATE_RANGE_SQL = """
SELECT 'listed_at' AS "column", min(listed_at) AS earliest, max(listed_at) AS latest,
       CAST(floor(epoch_us(max(listed_at)) / 86400000000.0 - epoch_us(min(listed_at)) / 86400000000.0) AS BIGINT) AS span_days,
       CAST(floor((epoch_us(max(listed_at)) - epoch_us(min(listed_at))) / 1000000.0) AS BIGINT) AS span_seconds
FROM listings
UNION ALL
SELECT 'loaded_at', min(loaded_at), max(loaded_at),
       CAST(floor(epoch_us(max(loaded_at)) / 86400000000.0 - epoch_us(min(loaded_at)) / 86400000000.0) AS BIGINT),
       CAST(floor((epoch_us(max(loaded_at)) - epoch_us(min(loaded_at))) / 1000000.0) AS BIGINT)
FROM listings
"""


def date_range_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest, latest and span of the listing and load times."""
    return profiling.date_range(listings(spark, base_dir), ["listed_at", "loaded_at"])


SKEW_REPORT_SQL = f"""
WITH s AS ({NUMERIC_SUMMARY_SQL})
SELECT "column", skew,
       CASE WHEN skew IS NULL THEN NULL WHEN abs(skew) < 0.5 THEN 'approximately symmetric'
            WHEN abs(skew) < 1 THEN 'moderately skewed' ELSE 'highly skewed' END AS label,
       CASE WHEN skew IS NULL THEN NULL ELSE abs(skew) > 2 END AS over_two
FROM s
"""


def skew_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skew label of every numeric column."""
    return profiling.skew_report(listings(spark, base_dir))


MISSING_REPORT_SQL = f"""
WITH c AS ({COLUMN_COUNTS_SQL})
SELECT "column", CAST(row_number() OVER (ORDER BY missing_pct DESC, position) AS INTEGER) AS rank,
       missing_count, missing_pct, round(missing_pct / 100.0, 3) AS fraction
FROM c WHERE missing_pct > 0
"""


def missing_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns with gaps, worst first."""
    return profiling.missing_report(listings(spark, base_dir))


def dataset_overview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shape, share of missing cells and columns per role."""
    return profiling.dataset_overview(listings(spark, base_dir))


def health_score_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completeness-based health score with the placeholder sub-scores."""
    return profiling.health_score(listings(spark, base_dir))


def filter_domains_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bounds or values each column's filter can offer."""
    return profiling.filter_domains(listings(spark, base_dir))


def target_candidates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns that could serve as prediction targets, ranked."""
    return profiling.target_candidates(listings(spark, base_dir))


def pick_group_column_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The colour column for a price/area chart."""
    return profiling.pick_group_column(listings(spark, base_dir), exclude=["price", "area_sqm"])


# ---------------------------------------------------------------- correlation

CORRELATION_MATRIX_SQL = f"""
WITH clean AS ({_NAN_FREE_LISTINGS}),
cols AS (SELECT unnest(['price', 'area_sqm', 'rooms', 'rating', 'build_year']) AS c),
long AS (SELECT row_number() OVER () AS rid, price, area_sqm, CAST(rooms AS DOUBLE) AS rooms, rating,
                CAST(build_year AS DOUBLE) AS build_year FROM clean),
pairs AS (SELECT a.c AS col_a, b.c AS col_b FROM cols a, cols b),
vals AS (
    SELECT col_a, col_b,
        CASE col_a WHEN 'price' THEN price WHEN 'area_sqm' THEN area_sqm WHEN 'rooms' THEN rooms
                   WHEN 'rating' THEN rating ELSE build_year END AS x,
        CASE col_b WHEN 'price' THEN price WHEN 'area_sqm' THEN area_sqm WHEN 'rooms' THEN rooms
                   WHEN 'rating' THEN rating ELSE build_year END AS y
    FROM pairs, long),
agg AS (SELECT col_a, col_b, regr_count(y, x) AS pairs, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
               regr_sxy(y, x) AS sxy FROM vals GROUP BY ALL)
SELECT col_a, col_b,
       CASE WHEN sxx > 0 AND syy > 0 THEN
            CASE WHEN col_a = col_b THEN 1.0 ELSE greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END END AS r,
       pairs
FROM agg
"""


def correlation_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed correlations of price, floor area, rooms, rating and build year."""
    return correlation.correlation_matrix(
        listings(spark, base_dir), ["price", "area_sqm", "rooms", "rating", "build_year"]
    )


def strong_pairs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric or binary column pairs with |r| > 0.5."""
    return correlation.strong_pairs(listings(spark, base_dir))


def top_correlations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten strongest pairs with a strength label."""
    return correlation.top_correlations(listings(spark, base_dir), k=10)


def related_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns strongly correlated with floor area."""
    return correlation.related_columns(listings(spark, base_dir), "area_sqm")


PEARSON_AREA_PRICE_SQL = f"""
WITH clean AS ({_NAN_FREE_LISTINGS}),
a AS (SELECT regr_count(price, area_sqm) AS m, regr_sxx(price, area_sqm) AS sxx, regr_syy(price, area_sqm) AS syy,
             regr_sxy(price, area_sqm) AS sxy FROM clean)
SELECT m, CASE WHEN m >= 3 AND sxx > 0 AND syy > 0 THEN greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END AS r FROM a
"""


def pearson_test_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson test of floor area against price."""
    return correlation.pearson_test(listings(spark, base_dir), "area_sqm", "price")


def spearman_test_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spearman rank test of floor area against price."""
    return correlation.spearman_test(listings(spark, base_dir), "area_sqm", "price")


PRICE_TREND_BY_TYPE_SQL = f"""
WITH clean AS ({_NAN_FREE_LISTINGS}),
a AS (SELECT property_type AS grp, count(*) AS n, regr_sxx(price, area_sqm) AS sxx, regr_syy(price, area_sqm) AS syy,
             regr_sxy(price, area_sqm) AS sxy, avg(area_sqm) AS mx, avg(price) AS my
      FROM clean WHERE area_sqm IS NOT NULL AND price IS NOT NULL AND property_type IS NOT NULL GROUP BY ALL)
SELECT grp AS "group", n,
       CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN n >= 2 AND sxx > 0 THEN my - (sxy / sxx) * mx END AS intercept,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2
FROM a
"""


def ols_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of price on floor area per property type."""
    return correlation.ols_trend(listings(spark, base_dir), "area_sqm", "price", "property_type")


# ------------------------------------------------------------------- filters

_LISTING_COLUMNS = (
    "listing_id, agent_id, city, district, property_type, listed_at, loaded_at, price, area_sqm, rooms, "
    "has_garage, is_featured, energy_label, rating, build_year, status, description"
)

PRICE_RANGE_SQL = "SELECT * FROM listings WHERE NOT isnan(price) AND price BETWEEN 200000 AND 400000"


def filter_range_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings priced from 200,000 to 400,000 inclusive."""
    return filters.filter_range(listings(spark, base_dir), "price", 200_000, 400_000)


ROOMS_OVER_FOUR_SQL = "SELECT * FROM listings WHERE rooms > 4"


def filter_compare_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings with more than four rooms."""
    return filters.filter_compare(listings(spark, base_dir), "rooms", "greater than", 4)


LOFTS_AND_CABINS_SQL = "SELECT * FROM listings WHERE property_type IN ('loft', 'cabin')"


def filter_in_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lofts and cabins."""
    return filters.filter_in(listings(spark, base_dir), "property_type", ["loft", "cabin"])


NOT_MARROWICK_SQL = "SELECT * FROM listings WHERE city IS DISTINCT FROM 'Marrowick'"


def filter_equals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings outside Marrowick, rows without a city kept."""
    return filters.filter_equals(listings(spark, base_dir), "city", "Marrowick", negate=True)


DESCRIPTION_PATTERN_SQL = "SELECT * FROM listings WHERE regexp_matches(description, 'ka[a-z]* sol')"


def filter_contains_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings whose description matches ``ka[a-z]* sol``."""
    return filters.filter_contains(listings(spark, base_dir), "description", "ka[a-z]* sol")


DISTRICT_PREFIX_SQL = "SELECT * FROM listings WHERE starts_with(district, 'D-1')"


def filter_prefix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings in districts whose code starts with ``D-1``."""
    return filters.filter_prefix(listings(spark, base_dir), "district", "D-1")


LISTED_SPRING_2022_SQL = (
    "SELECT * FROM listings WHERE CAST(listed_at AS DATE) BETWEEN DATE '2022-03-01' AND DATE '2022-06-30'"
)


def filter_date_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings that went live from March to June 2022."""
    return filters.filter_date(listings(spark, base_dir), "listed_at", "between", "2022-03-01", "2022-06-30")


SAVED_FILTER = {
    "price": {"min": 150000, "max": 500000},
    "city": {"values": ["Ostvale", "Løvhaven"]},
    "rooms": {"min": 3},
    "floor": {"values": ["x"]},
}

SAVED_FILTER_SQL = (
    "SELECT * FROM listings WHERE NOT isnan(price) AND price BETWEEN 150000 AND 500000 "
    "AND city IN ('Ostvale', 'Løvhaven')"
)


def filter_by_spec_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings passing a saved filter dictionary."""
    return filters.filter_by_spec(listings(spark, base_dir), SAVED_FILTER)


SAVED_RULES = [
    ("price", "less than", 300000),
    ("status", "not equals", "sold"),
    ("listed_at", "after", "2022-12-31"),
    ("listing_id", "equals", 5),
]

SAVED_RULES_SQL = (
    "SELECT * FROM listings WHERE NOT isnan(price) AND price < 300000 AND status IS DISTINCT FROM 'sold' "
    "AND CAST(listed_at AS DATE) > DATE '2022-12-31'"
)


def _roles(df: DataFrame) -> dict[str, str]:
    return {r["column"]: r["role"] for r in profiling.infer_roles(df).collect()}


def filter_by_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings passing a list of role-aware column rules."""
    df = listings(spark, base_dir)
    return filters.filter_by_rules(df, SAVED_RULES, _roles(df))


def select_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric columns whose name contains an ``a``."""
    df = listings(spark, base_dir)
    return filters.select_columns(df, _roles(df), ["numeric"], "A")


# ------------------------------------------------------------- points, rows

SCATTER_AREA_PRICE_SQL = f"""
SELECT area_sqm AS x, price AS y, property_type AS color FROM ({_NAN_FREE_LISTINGS})
WHERE area_sqm IS NOT NULL AND price IS NOT NULL
"""


def scatter_points_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Floor area against price, coloured by property type."""
    return charts.scatter_points(listings(spark, base_dir), "area_sqm", "price", color="property_type")


PAIR_POINTS_SQL = f"""
WITH clean AS ({_NAN_FREE_LISTINGS}),
long AS (
    SELECT 'price' AS x_name, 'area_sqm' AS y_name, price AS x, area_sqm AS y, property_type AS color FROM clean
    UNION ALL SELECT 'price', 'rooms', price, CAST(rooms AS DOUBLE), property_type FROM clean
    UNION ALL SELECT 'area_sqm', 'price', area_sqm, price, property_type FROM clean
    UNION ALL SELECT 'area_sqm', 'rooms', area_sqm, CAST(rooms AS DOUBLE), property_type FROM clean
    UNION ALL SELECT 'rooms', 'price', CAST(rooms AS DOUBLE), price, property_type FROM clean
    UNION ALL SELECT 'rooms', 'area_sqm', CAST(rooms AS DOUBLE), area_sqm, property_type FROM clean)
SELECT * FROM long WHERE x IS NOT NULL AND y IS NOT NULL
"""


def pair_points_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair-plot points of price, floor area and rooms."""
    df = listings(spark, base_dir)
    cols = ["price", "area_sqm", "rooms"]
    color = profiling.pick_group_column(df, exclude=cols).collect()[0][0]
    return charts.pair_points(df, cols, color=color)


PREVIEW_TOTAL_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_FULL_ORDER_SQL}) AS INTEGER) AS row_no, {_LISTING_COLUMNS},
       (SELECT count(*) FROM listings) AS total_rows
FROM listings ORDER BY {_FULL_ORDER_SQL} LIMIT 10
"""


def preview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """First ten listings in key order and the row count."""
    return rows.preview(listings(spark, base_dir), FULL_LISTING_ORDER, k=10)


FIRST_100K_SQL = f"""
SELECT row_number() OVER (ORDER BY {_FULL_ORDER_SQL}) AS row_no, {_LISTING_COLUMNS}
FROM listings ORDER BY {_FULL_ORDER_SQL} LIMIT 100000
"""


def limit_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 100,000 listings in key order."""
    return rows.limit_rows(listings(spark, base_dir), FULL_LISTING_ORDER, max_rows=100_000)


FIRST_CITIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_FULL_ORDER_SQL}) AS INTEGER) AS row_no, city AS value
FROM listings WHERE city IS NOT NULL ORDER BY {_FULL_ORDER_SQL} LIMIT 10
"""


def sample_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """First ten non-null cities in key order."""
    return rows.sample_values(listings(spark, base_dir), "city", FULL_LISTING_ORDER, k=10)


def sample_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A repeatable sample of exactly 10,000 listings."""
    return rows.sample_rows(listings(spark, base_dir), size=10_000, seed=42)


TOP_FIVE_CITIES_SQL = """
SELECT * FROM listings WHERE city IN (
    SELECT city FROM listings WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city LIMIT 5)
"""


def keep_top_categories_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings in the five most frequent cities."""
    return rows.keep_top_categories(listings(spark, base_dir), "city", 5)


PRICE_AREA_SERIES_SQL = f"""
SELECT listed_at AS x, 'price' AS series, price AS y FROM ({_NAN_FREE_LISTINGS})
UNION ALL SELECT listed_at, 'area_sqm', area_sqm FROM ({_NAN_FREE_LISTINGS})
"""


def line_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price and floor area series over the listing time."""
    return charts.line_series(listings(spark, base_dir), "listed_at", ["price", "area_sqm"])


PRICE_BY_POSITION_SQL = f"""
SELECT row_number() OVER (ORDER BY {_FULL_ORDER_SQL}) - 1 AS position, price AS y FROM listings
"""


def index_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price against row position in key order."""
    return charts.index_series(listings(spark, base_dir), "price", FULL_LISTING_ORDER)


# ------------------------------------------------------------- composites


def profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-column profile; the profile table is written and returned."""
    from tablescope.plans.profile import profile

    return write_result(profile(listings(spark, base_dir)), "listings_profile")


def profile_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile with sketch medians and distinct counts, written and returned."""
    from tablescope.plans.profile import profile

    return write_result(profile(listings(spark, base_dir), approx=True), "listings_profile_approx")


def column_detail_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram and summary statistics of the price column."""
    from tablescope.plans.profile import column_detail

    return column_detail(listings(spark, base_dir), "price")


def insights_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to six ordered findings about the listings."""
    from tablescope.plans.profile import insights

    return insights(listings(spark, base_dir))


def recommend_charts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to ten recommended charts."""
    from tablescope.plans.profile import recommend_charts

    return recommend_charts(listings(spark, base_dir))


def recommended_chart_data_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The data of every recommended chart.  The scatter charts' correlations
    and trend lines are written beside it as ``recommended_scatter_trends``."""
    from tablescope.plans.profile import gather_facts
    from tablescope.plans.recommended import recommended_chart_data, scatter_trends

    table = listings(spark, base_dir)
    facts = gather_facts(table)
    write_result(scatter_trends(table, facts), "recommended_scatter_trends")
    return recommended_chart_data(table, facts)


def target_analysis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price distribution per listing status, status taken as the target."""
    from tablescope.plans.profile import target_analysis

    return target_analysis(listings(spark, base_dir), "status", ["price", "rooms"])


STATUS_PRICE_BOX_SQL = _box_sql("status", 8) + """
SELECT grp AS "group", count, q1, median, q3, lower_whisker, upper_whisker, outliers FROM stats
"""


def dataset_digest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact model context of the listings."""
    from tablescope.plans.profile import dataset_digest

    return dataset_digest(listings(spark, base_dir), LISTING_ORDER)


def column_digest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model context of the property type column."""
    from tablescope.plans.profile import column_digest

    return column_digest(listings(spark, base_dir), "property_type")


# ------------------------------------------------------------ role-based SQL

_COLUMN_KINDS = [
    ("listing_id", "number"), ("agent_id", "number"), ("city", "string"), ("district", "string"),
    ("property_type", "string"), ("listed_at", "datetime"), ("loaded_at", "datetime"), ("price", "number"),
    ("area_sqm", "number"), ("rooms", "number"), ("has_garage", "number"), ("is_featured", "number"),
    ("energy_label", "string"), ("rating", "number"), ("build_year", "number"), ("status", "string"),
    ("description", "string"),
]


def _column_facts_sql() -> str:
    """Per column: kind, row count, distinct count, values outside {0, 1},
    values shaped like dates, sample standard deviation."""
    parts = []
    for i, (c, kind) in enumerate(_COLUMN_KINDS):
        v = f"CAST({c} AS DOUBLE)" if kind == "number" else c
        nb = f"count(*) FILTER (WHERE {v} IS NOT NULL AND {v} NOT IN (0, 1))" if kind == "number" else "NULL"
        dates = (
            f"count(*) FILTER (WHERE regexp_full_match({c}, '\\d{{1,4}}[-/][A-Za-z0-9]{{1,3}}[-/]\\d{{1,4}}'))"
            if kind == "string"
            else "NULL"
        )
        std = f"stddev_samp({v} - (SELECT min({v}) FROM clean))" if kind == "number" else "NULL"
        parts.append(
            f"SELECT '{c}' AS \"column\", {i} AS position, '{kind}' AS kind, count(*) AS n, "
            f"count(DISTINCT {c}) AS ndv, {nb} AS non_binary, {dates} AS date_shaped, {std} AS std, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS missing FROM clean"
        )
    return f"WITH clean AS ({_NAN_FREE_LISTINGS}) " + " UNION ALL ".join(parts)


_ROLES_SQL = f"""
SELECT *, CASE
    WHEN kind = 'datetime' THEN 'datetime'
    WHEN kind = 'string' AND date_shaped = n THEN 'datetime'
    WHEN kind = 'number' AND non_binary = 0 THEN 'binary'
    WHEN kind = 'number' AND (lower("column") LIKE '%id%' OR lower("column") LIKE '%key%') AND ndv > 0.9 * n THEN 'id'
    WHEN kind = 'number' THEN 'numeric'
    WHEN ndv < least(0.2 * n, 50) THEN 'categorical'
    ELSE 'text' END AS role
FROM ({_column_facts_sql()})
"""

ROLES_SQL = f'SELECT "column", CAST(position AS INTEGER) AS position, role FROM ({_ROLES_SQL})'

OVERVIEW_SQL = f"""
WITH r AS ({_ROLES_SQL})
SELECT max(n) AS row_count, CAST(count(*) AS INTEGER) AS column_count,
       CASE WHEN max(n) > 0 THEN 100.0 * sum(missing) / (max(n) * count(*)) END AS missing_pct,
       CAST(count(*) FILTER (WHERE role = 'datetime') AS INTEGER) AS n_datetime,
       CAST(count(*) FILTER (WHERE role = 'binary') AS INTEGER) AS n_binary,
       CAST(count(*) FILTER (WHERE role = 'id') AS INTEGER) AS n_id,
       CAST(count(*) FILTER (WHERE role = 'numeric') AS INTEGER) AS n_numeric,
       CAST(count(*) FILTER (WHERE role = 'categorical') AS INTEGER) AS n_categorical,
       CAST(count(*) FILTER (WHERE role = 'text') AS INTEGER) AS n_text,
       CAST(0 AS INTEGER) AS n_other
FROM r
"""

HEALTH_SQL = f"""
WITH o AS ({OVERVIEW_SQL})
SELECT 100.0 - missing_pct AS completeness,
       CAST(CASE WHEN n_datetime > 0 THEN 100 ELSE 0 END AS INTEGER) AS timeliness,
       CAST(85 AS INTEGER) AS uniqueness, CAST(92 AS INTEGER) AS consistency, CAST(90 AS INTEGER) AS validity,
       CAST(floor((100.0 - missing_pct + 92 + 90) / 3 + 0.5) AS BIGINT) AS score
FROM o
"""

TARGETS_SQL = f"""
WITH r AS ({_ROLES_SQL}),
t AS (
    SELECT "column", position, 'class' AS kind, 0 AS grp FROM r WHERE role IN ('binary', 'categorical') AND ndv < 10
    UNION ALL
    SELECT "column", position, 'value', 1 FROM r
    WHERE role = 'numeric' AND std > 0 AND lower("column") NOT LIKE '%id%')
SELECT CAST(row_number() OVER (ORDER BY grp, position) AS INTEGER) AS rank, "column", kind FROM t
"""

GROUP_COLUMN_SQL = f"""
WITH r AS ({_ROLES_SQL})
SELECT arg_min("column", position) AS "column" FROM r
WHERE ndv <= 10 AND "column" NOT IN ('price', 'area_sqm')
"""


def _pairs_sql() -> str:
    cols = [c for c, k in _COLUMN_KINDS if k == "number"]
    pos = {c: i for i, (c, _) in enumerate(_COLUMN_KINDS)}
    parts = []
    for a_i, a in enumerate(cols):
        for b in cols[a_i + 1:]:
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, {pos[a]} AS pa, {pos[b]} AS pb, "
                f"regr_sxx(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) AS sxx, "
                f"regr_syy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) AS syy, "
                f"regr_sxy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) AS sxy FROM clean"
            )
    return f"""
WITH clean AS ({_NAN_FREE_LISTINGS}),
r AS ({_ROLES_SQL}),
scope AS (SELECT "column" FROM r WHERE role IN ('numeric', 'binary')),
p AS ({" UNION ALL ".join(parts)}),
c AS (SELECT col_a, col_b, pa, pb,
             CASE WHEN sxx > 0 AND syy > 0 THEN greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END AS r
      FROM p WHERE col_a IN (SELECT "column" FROM scope) AND col_b IN (SELECT "column" FROM scope)),
strong AS (SELECT *, abs(r) AS abs_r FROM c WHERE abs(r) > 0.5)
"""


STRONG_PAIRS_SQL = _pairs_sql() + """
SELECT col_a, col_b, r, abs_r, CAST(row_number() OVER (ORDER BY abs_r DESC, pa, pb) AS INTEGER) AS rank FROM strong
"""

TOP_CORRELATIONS_SQL = f"""
WITH s AS ({STRONG_PAIRS_SQL})
SELECT *, CASE WHEN abs_r > 0.8 THEN 'very strong' WHEN abs_r > 0.6 THEN 'strong' ELSE 'moderate' END AS strength
FROM s WHERE rank <= 10
"""

AREA_PARTNERS_SQL = _pairs_sql() + """
, mine AS (
    SELECT CASE WHEN col_a = 'area_sqm' THEN col_b ELSE col_a END AS partner,
           CASE WHEN col_a = 'area_sqm' THEN pb ELSE pa END AS ppos, r, abs_r
    FROM strong WHERE 'area_sqm' IN (col_a, col_b))
SELECT partner, r, abs_r, CAST(row_number() OVER (ORDER BY abs_r DESC, ppos) AS INTEGER) AS rank FROM mine
"""
