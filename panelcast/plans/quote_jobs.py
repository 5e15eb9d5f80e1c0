"""Jobs over vendor quotes, the catalog of requested series and price files.

Each job takes ``(spark, folder)`` and returns a DataFrame.  Jobs that must
leave a table behind write it under the shared checkpoint folder (see
:mod:`panelcast.session`) and return the table read back, so the result is
what a later job would load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import panel as pn
from ..session import scratch_path
from ..sources import price_files as pf
from ..sources.tables import load
from .kept import kept


def quote_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The clean daily panel of a data folder (not written)."""
    return pn.clean_quote_panel(load(spark, folder, "quotes"))


def kept_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The clean daily panel, written once per version of the quotes and read back."""
    return kept(spark, "quote_panel", folder, ["quotes"], {}, lambda: quote_panel(spark, folder))


def clean_quote_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Clean daily close and log close per series and date, written as a table
    partitioned by series and read back."""
    path = scratch_path(spark, "clean_quote_panel")
    pn.write_panel(quote_panel(spark, folder), path)
    return pn.read_panel(spark, path)


def quote_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """How dirty the quote feed is, per listing venue."""
    return pn.quote_quality_report(load(spark, folder, "quotes"))


def quote_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Series and dates whose close was revised, with first and final value."""
    return pn.revised_quotes(load(spark, folder, "quotes"))


def select_closes(spark: SparkSession, folder: str, tickers: list[str] | None = None,
                  start: str = "2007-01-01", end: str = "2017-12-31") -> DataFrame:
    """Closes of chosen tickers (default: every requested ticker) in
    ``[start, end)``."""
    wanted = tickers if tickers is not None else load(spark, folder, "catalog").select("requested")
    return pn.select_closes(quote_panel(spark, folder), wanted, start, end)


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Span, missing trading days and NULL prices of each panel series."""
    return pn.series_gaps(quote_panel(spark, folder))


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows with year, month and month label, for price charts."""
    return pn.price_history(quote_panel(spark, folder))


def tag_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Request list and market-cap class of each requested panel series."""
    return pn.tag_cohorts(quote_panel(spark, folder), load(spark, folder, "catalog"))


def series_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered list of loaded series per cohort, kept as a table that the
    alignment and sample jobs reload."""
    return kept(spark, "series_manifest", folder, ["quotes", "catalog"], {},
                lambda: pn.series_manifest(kept_panel(spark, folder), load(spark, folder, "catalog")))


def full_panel(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The clean panel and the manifest over the request lists and the sectors."""
    def both(name: str) -> DataFrame:
        return load(spark, folder, name).unionByName(load(spark, folder, f"sector_{name}"))

    panel = kept(spark, "full_panel", folder, ["quotes", "sector_quotes"], {},
                 lambda: pn.clean_quote_panel(both("quotes")))
    return panel, pn.series_manifest(panel, both("catalog"))


def cohort_comovement(spark: SparkSession, folder: str) -> DataFrame:
    """How closely each series moves with the rest of its cohort, over the request
    lists and the sectors: which cohorts are worth a shared model."""
    return pn.cohort_comovement(*full_panel(spark, folder))


def write_price_files(spark: SparkSession, folder: str) -> DataFrame:
    """One CSV per non-empty panel series; returns what each file holds."""
    return pf.write_price_files(spark, quote_panel(spark, folder),
                                scratch_path(spark, "write_price_files"))


def ingest_price_files(spark: SparkSession, folder: str) -> DataFrame:
    """Dated closes and log closes of every downloaded price file, written as a
    table partitioned by series and read back."""
    rows = pf.ingest_price_lines(load(spark, folder, "price_lines"))
    path = scratch_path(spark, "ingest_price_files")
    pf.write_clean_lines(rows, path)
    return (spark.read.schema("file_name string, line_no int, date date, price double, "
                              "y double, series string").parquet(path)
            # A partition folder can't tell an empty name from none; here every row has one.
            .select("file_name", "line_no", F.coalesce("series", F.lit("")).alias("series"), "date", "price", "y"))


def reconcile_price_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per downloaded price file: dates shared with the vendor feed, closes that differ and
    dates that either lacks.  Those dates are kept as the table ``price_differences``."""
    lines = load(spark, folder, "price_lines")
    compared = kept(spark, "price_comparison", folder, ["price_lines", "quotes"], {},
                    lambda: pf.compare_with_feed(lines, kept_panel(spark, folder)))
    kept(spark, "price_differences", folder, ["price_lines", "quotes"], {}, lambda: compared.where("state != 'equal'"))
    return pf.reconciliation(lines, compared)


def resolve_series_files(spark: SparkSession, folder: str) -> DataFrame:
    """Price file of every requested ticker, matched ignoring case."""
    return pf.resolve_series_files(load(spark, folder, "catalog"),
                                   load(spark, folder, "price_lines"))


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load status and line counts of every requested series."""
    return pf.ingest_report(load(spark, folder, "catalog"), load(spark, folder, "price_lines"))


# Portable SQL of the same jobs.

RECONCILE_PRICE_FILES_SQL = r"""
WITH q AS (
  SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS series, trade_date AS date,
         arg_max_null(close, (loaded_at, quote_id)) AS close
  FROM quotes GROUP BY 1, 2),
feed AS (SELECT series, date, CASE WHEN isfinite(close) THEN close END AS price FROM q),
files AS (
  SELECT DISTINCT file_name, upper(trim(CASE WHEN contains(file_name, '_') THEN split_part(file_name, '_', 1)
                                             ELSE regexp_replace(file_name, '\.[^.]*$', '') END)) AS series
  FROM price_lines WHERE lower(file_name) LIKE '%.csv'),
d AS (
  SELECT file_name, line_no, TRY_CAST(trim(c0, E' \t\n\r\f\v') AS DATE) AS date, TRY_CAST(trim(c1, E' \t\n\r\f\v') AS DOUBLE) AS price
  FROM price_lines
  WHERE lower(file_name) LIKE '%.csv' AND regexp_full_match(trim(c0, E' \t\n\r\f\v'), '\d{4}-\d{2}-\d{2}')),
own AS (
  SELECT file_name, date, CASE WHEN isfinite(price) THEN price END AS price FROM d WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_name, date ORDER BY line_no DESC) = 1),
known AS (SELECT f.file_name, e.date, e.price FROM files f JOIN feed e USING (series)),
c AS (
  SELECT coalesce(o.file_name, k.file_name) AS file_name, o.date IS NOT NULL AS in_file, k.date IS NOT NULL AS in_feed,
         o.price IS DISTINCT FROM k.price AS differs,
         CASE WHEN o.price > 0 AND k.price > 0 THEN abs(ln(o.price) - ln(k.price)) END AS gap
  FROM own o FULL JOIN known k ON o.file_name = k.file_name AND o.date = k.date)
SELECT f.file_name, f.series, count(*) FILTER (WHERE in_file AND in_feed) AS shared,
       count(*) FILTER (WHERE in_file AND in_feed AND differs) AS differing,
       count(*) FILTER (WHERE in_file AND NOT in_feed) AS file_only,
       count(*) FILTER (WHERE in_feed AND NOT in_file) AS feed_only, max(gap) AS max_gap
FROM files f LEFT JOIN c USING (file_name) GROUP BY 1, 2
"""

CLEAN_QUOTE_PANEL_SQL = r"""
WITH panel AS (
  SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS series, trade_date AS date,
         arg_max_null(venue, (loaded_at, quote_id)) AS venue,
         arg_max_null(close, (loaded_at, quote_id)) AS close
  FROM quotes GROUP BY 1, 2)
SELECT series, date, venue,
       CASE WHEN isfinite(close) THEN close END AS price,
       CASE WHEN isfinite(close) AND close > 0 THEN ln(close) END AS y
FROM panel
"""

QUOTE_QUALITY_REPORT_SQL = r"""
WITH q AS (SELECT *, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS series FROM quotes),
base AS (
  SELECT venue, count(*) AS rows, count(DISTINCT series) AS series,
         sum(CASE WHEN close IS NULL OR NOT isfinite(close) THEN 1 ELSE 0 END) AS missing_close,
         sum(CASE WHEN isfinite(close) AND close <= 0 THEN 1 ELSE 0 END) AS nonpositive_close
  FROM q GROUP BY venue),
copies AS (
  SELECT venue, sum(c - 1) AS repeated_rows FROM (
    SELECT venue, count(*) AS c FROM q
    GROUP BY symbol, venue, trade_date, open, close, adj_close, volume, currency, loaded_at, flags)
  GROUP BY venue),
rev AS (
  SELECT venue, count(*) AS revised_keys FROM (
    SELECT venue, series, trade_date FROM q GROUP BY 1, 2, 3
    HAVING count(DISTINCT close) + max(CASE WHEN close IS NULL THEN 1 ELSE 0 END) >= 2)
  GROUP BY venue)
SELECT b.venue, b.rows, b.series, CAST(b.missing_close AS BIGINT) AS missing_close,
       CAST(b.nonpositive_close AS BIGINT) AS nonpositive_close,
       CAST(c.repeated_rows AS BIGINT) AS repeated_rows,
       CAST(coalesce(r.revised_keys, 0) AS BIGINT) AS revised_keys
FROM base b JOIN copies c USING (venue) LEFT JOIN rev r USING (venue)
"""

QUOTE_CORRECTIONS_SQL = r"""
WITH q AS (SELECT *, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS series FROM quotes)
SELECT series, trade_date AS date, count(*) AS deliveries,
       arg_min_null(close, (loaded_at, quote_id)) AS first_close,
       arg_max_null(close, (loaded_at, quote_id)) AS final_close,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS final_loaded_at
FROM q GROUP BY 1, 2
HAVING count(DISTINCT close) + max(CASE WHEN close IS NULL THEN 1 ELSE 0 END) >= 2
"""

SELECT_CLOSES_SQL = "SELECT series, date, price FROM (" + CLEAN_QUOTE_PANEL_SQL + r"""
) p WHERE date >= DATE '2007-01-01' AND date < DATE '2017-12-31'
  AND series IN (SELECT upper(regexp_replace(requested, '^\s+|\s+$', '', 'g')) FROM catalog)
"""

SERIES_GAPS_SQL = r"""
WITH panel AS (
  SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS series, trade_date AS date,
         arg_max_null(close, (loaded_at, quote_id)) AS close
  FROM quotes GROUP BY 1, 2),
cal AS (SELECT DISTINCT date FROM panel),
s AS (SELECT series, count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
             sum(CASE WHEN isfinite(close) AND close > 0 THEN 0 ELSE 1 END) AS null_prices
      FROM panel GROUP BY series)
SELECT s.series, s.rows, s.first_date, s.last_date, CAST(s.null_prices AS BIGINT) AS null_prices,
       CAST((SELECT count(*) FROM cal WHERE cal.date BETWEEN s.first_date AND s.last_date)
            - s.rows AS BIGINT) AS missing_days
FROM s
"""

PRICE_HISTORY_SQL = r"""
WITH p AS (""" + CLEAN_QUOTE_PANEL_SQL + r""")
SELECT series, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       strftime(date, '%b') AS month_label, price, y FROM p
"""

TAG_COHORTS_SQL = r"""
WITH s AS (SELECT DISTINCT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS series FROM quotes),
c AS (SELECT upper(regexp_replace(requested, '^\s+|\s+$', '', 'g')) AS series,
             arg_min_null(cohort, entry_id) AS list_cohort, arg_min_null(market_cap, entry_id) AS market_cap
      FROM catalog GROUP BY 1)
SELECT s.series, c.list_cohort, c.market_cap,
       CASE WHEN c.market_cap IS NULL THEN NULL WHEN c.market_cap > 120000000 THEN 'large'
            WHEN c.market_cap < 50000000 THEN 'small' ELSE 'mid' END AS cap_class
FROM s JOIN c USING (series)
"""

SERIES_MANIFEST_SQL = r"""
WITH panel AS (""" + CLEAN_QUOTE_PANEL_SQL + r"""),
loaded AS (SELECT DISTINCT series FROM panel WHERE y IS NOT NULL),
r AS (SELECT cohort, upper(regexp_replace(requested, '^\s+|\s+$', '', 'g')) AS series,
             min(entry_id) AS entry_id
      FROM catalog GROUP BY 1, 2)
SELECT cohort, series, CAST(row_number() OVER (PARTITION BY cohort ORDER BY entry_id) - 1 AS INTEGER) AS pos,
       entry_id
FROM r WHERE series IN (SELECT series FROM loaded)
"""

WRITE_PRICE_FILES_SQL = r"""
WITH panel AS (""" + CLEAN_QUOTE_PANEL_SQL + r""")
SELECT series, count(*) AS rows, min(date) AS first_date, max(date) AS last_date
FROM panel GROUP BY series HAVING count(price) > 0
"""

PRICE_FILE_ROWS_SQL = r"""
WITH l AS (
  SELECT file_name, line_no,
         CASE WHEN instr(file_name, '_') > 0 THEN split_part(file_name, '_', 1)
              ELSE regexp_replace(file_name, '\.[^.]*$', '') END AS series,
         CASE WHEN regexp_matches(trim(c0), '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(trim(c0), '%Y-%m-%d')::DATE END AS date,
         TRY_CAST(trim(c1) AS DOUBLE) AS p
  FROM price_lines WHERE lower(file_name) LIKE '%.csv')
SELECT file_name, line_no, series, date,
       CASE WHEN isfinite(p) THEN p END AS price,
       CASE WHEN isfinite(p) AND p > 0 THEN ln(p) END AS y
FROM l WHERE date IS NOT NULL
"""

INGEST_PRICE_FILES_SQL = PRICE_FILE_ROWS_SQL

RESOLVE_SERIES_FILES_SQL = r"""
WITH f AS (
  SELECT DISTINCT file_name,
         upper(CASE WHEN instr(file_name, '_') > 0 THEN split_part(file_name, '_', 1)
                    ELSE regexp_replace(file_name, '\.[^.]*$', '') END) AS series
  FROM price_lines WHERE lower(file_name) LIKE '%.csv'),
g AS (SELECT series, min(file_name) AS file_name, count(*) AS candidates FROM f GROUP BY series)
SELECT c.entry_id, upper(regexp_replace(c.requested, '^\s+|\s+$', '', 'g')) AS series,
       g.file_name, CAST(coalesce(g.candidates, 0) AS BIGINT) AS candidates
FROM catalog c LEFT JOIN g ON g.series = upper(regexp_replace(c.requested, '^\s+|\s+$', '', 'g'))
"""

INGEST_REPORT_SQL = "WITH rows_ AS (" + PRICE_FILE_ROWS_SQL + "), res AS (" + RESOLVE_SERIES_FILES_SQL + r"""),
cnt AS (SELECT file_name, count(*) AS rows, sum(CASE WHEN price > 0 THEN 1 ELSE 0 END) AS valid_rows
        FROM rows_ GROUP BY file_name),
dup AS (SELECT file_name, count(*) AS dup_dates FROM (
          SELECT file_name, date FROM rows_ GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY file_name)
SELECT r.entry_id, r.series, r.file_name,
       CASE WHEN r.file_name IS NULL THEN 'missing' WHEN coalesce(c.rows, 0) = 0 THEN 'empty'
            WHEN coalesce(c.valid_rows, 0) = 0 THEN 'error' ELSE 'ok' END AS status,
       CAST(coalesce(c.rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(c.valid_rows, 0) AS BIGINT) AS valid_rows,
       CAST(coalesce(c.rows, 0) - coalesce(c.valid_rows, 0) AS BIGINT) AS bad_rows,
       CAST(coalesce(d.dup_dates, 0) AS BIGINT) AS dup_dates
FROM res r LEFT JOIN cnt c USING (file_name) LEFT JOIN dup d USING (file_name)
"""

COHORT_COMOVEMENT_SQL = r"""
WITH q AS (SELECT symbol, trade_date, close, loaded_at, quote_id FROM quotes
           UNION ALL SELECT symbol, trade_date, close, loaded_at, quote_id FROM sector_quotes),
panel AS (
  SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS series, trade_date AS date,
         arg_max_null(close, (loaded_at, quote_id)) AS close
  FROM q GROUP BY 1, 2),
p AS (SELECT series, date, CASE WHEN isfinite(close) AND close > 0 THEN ln(close) END AS y FROM panel),
changes AS (SELECT series, date, y - lag(y) OVER (PARTITION BY series ORDER BY date) AS change FROM p),
manifest AS (
  SELECT DISTINCT cohort, upper(regexp_replace(requested, '^\s+|\s+$', '', 'g')) AS series
  FROM (SELECT cohort, requested FROM catalog UNION ALL SELECT cohort, requested FROM sector_catalog)
  WHERE upper(regexp_replace(requested, '^\s+|\s+$', '', 'g')) IN (SELECT series FROM p WHERE y IS NOT NULL)),
m AS (SELECT cohort, series, date, change FROM changes JOIN manifest USING (series) WHERE change IS NOT NULL),
peers AS (
  SELECT a.cohort, a.series, a.date, any_value(a.change) AS change, avg(b.change) AS peers
  FROM m a JOIN m b ON a.cohort = b.cohort AND a.date = b.date AND a.series <> b.series
  GROUP BY 1, 2, 3)
SELECT f.cohort, f.series, count(r.peers) AS days,
       CASE WHEN min(r.change) < max(r.change) AND min(r.peers) < max(r.peers) THEN corr(r.change, r.peers) END AS corr
FROM manifest f LEFT JOIN peers r USING (cohort, series)
GROUP BY f.cohort, f.series
"""
