"""Jobs that check, type and summarize deliveries and their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regkit.functions.dates import epoch_days as to_epoch_days
from regkit.functions.text import canonical_names as canonical_type_names
from regkit.functions.text import localized_text as no_text
from regkit.operators import periods as P
from regkit.operators import profile as A
from regkit.operators import rows as R
from regkit.operators import validate as V
from regkit.operators.deliveries import parsed_deliveries, usable_profile
from regkit.sources import delivery_lines as S
from regkit.sources.tables import Catalog


def _observations(c: Catalog) -> DataFrame:
    return R.normalize_observations(c.lines, usable_profile(c.deliveries), deduplicated=True)


def parse_delivery_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct line split into its four verbatim fields, malformed lines marked."""
    return S.parse_delivery_lines(Catalog(spark, tables_dir).delivery_lines)


def epoch_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and stop of every well-formed line as days since 1970-01-01."""
    parsed = S.parse_delivery_lines(Catalog(spark, tables_dir).delivery_lines).where(~F.col("malformed"))
    return parsed.select(
        "job_id",
        "line_no",
        to_epoch_days(F.col("start")).alias("start_days"),
        to_epoch_days(F.col("stop")).alias("stop_days"),
    )


def check_delivery_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule each line of a usable delivery breaks."""
    c = Catalog(spark, tables_dir)
    return R.check_delivery_rows(c.delivery_lines, usable_profile(c.deliveries))


def find_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation keys delivered on two or more line numbers of one delivery."""
    c = Catalog(spark, tables_dir)
    return R.find_duplicate_keys(c.delivery_lines, usable_profile(c.deliveries))


def normalize_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed observations of every clean line."""
    return _observations(Catalog(spark, tables_dir)).select(*R.OBSERVATION_COLUMNS)


def parse_metadata_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields later steps use from every delivered document."""
    parsed = parsed_deliveries(Catalog(spark, tables_dir).deliveries)
    measure = F.get(F.col("d.measureVariables"), 0)
    domain = measure["valueDomain"]
    on = F.col("parsed")
    return parsed.select(
        "job_id",
        "parsed",
        F.when(on, F.col("d.temporalityType")).alias("temporality_type"),
        F.when(on, measure["dataType"]).alias("data_type"),
        F.when(on, F.get(F.col("d.identifierVariables"), 0)["unitType"]).alias("unit_type"),
        F.when(on, measure["unitType"]).alias("measure_unit_type"),
        F.when(on, F.size(domain["codeList"])).try_cast("int").alias("code_count"),
        F.when(on, F.size(domain["sentinelAndMissingValues"])).try_cast("int").alias("sentinel_count"),
        F.when(on, F.array_join(F.col("d.dataRevision.temporalEnd.successors"), ",")).alias("successors"),
    ).withColumn("code_count", F.when(F.col("code_count") >= 0, F.col("code_count"))).withColumn(
        "sentinel_count", F.when(F.col("sentinel_count") >= 0, F.col("sentinel_count"))
    )


def check_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is wrong with each delivered document."""
    c = Catalog(spark, tables_dir)
    return V.check_metadata(c.deliveries, c.unit_types)


def summary(c: Catalog) -> DataFrame:
    return R.fault_summary(c.lines, usable_profile(c.deliveries))


def _report(c: Catalog, faults: DataFrame | None = None) -> DataFrame:
    faults = summary(c) if faults is None else faults
    return V.summary_report(faults, V.check_metadata(c.deliveries, c.unit_types))


def violation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faults per delivery, source and rule."""
    return _report(Catalog(spark, tables_dir))


def gate(c: Catalog) -> DataFrame:
    return V.validation_gate(c.deliveries, summary(c), V.check_metadata(c.deliveries, c.unit_types))


def validation_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject each import delivery as a whole."""
    return gate(Catalog(spark, tables_dir))


def temporal_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest day of each delivery's clean data."""
    return A.temporal_coverage(_observations(Catalog(spark, tables_dir)))


def status_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct snapshot days of each STATUS delivery."""
    return A.status_dates(_observations(Catalog(spark, tables_dir))).drop("days")


def yearly_distinct_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct units per year of each yearly-partitioned delivery."""
    return A.yearly_distinct_units(_observations(Catalog(spark, tables_dir)))


def approx_distinct_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of the distinct units of each delivery."""
    units = S.well_formed_lines(Catalog(spark, tables_dir).delivery_lines.select("job_id", "line_no", "line"))
    return A.approx_distinct_units(units.where(F.col("unit_id").isNotNull()))


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimates of the median and 90th percentile of numeric measures."""
    return A.approx_value_quantiles(_observations(Catalog(spark, tables_dir)))


def _codes(c: Catalog) -> tuple[DataFrame, DataFrame, DataFrame]:
    parsed = parsed_deliveries(c.deliveries)
    codes = P.code_lists(parsed)
    return parsed, codes, P.segment_validity(codes)


def segment_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disjoint consecutive validity periods of every code list."""
    return _codes(Catalog(spark, tables_dir))[2]


def codes_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The codes valid throughout each period, in list order."""
    _, codes, periods = _codes(Catalog(spark, tables_dir))
    listed = P.codes_per_period(codes, periods)
    return listed.select(
        "job_id", "period_start", F.array_join("code_list", ",").alias("codes"), F.size("code_list").alias("n_codes")
    )


def sentinel_periods(c: Catalog) -> DataFrame:
    parsed, codes, periods = _codes(c)
    return P.append_sentinels(P.codes_per_period(codes, periods), P.sentinel_lists(parsed))


def append_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each period's codes followed by the list's sentinels, and the sentinels alone."""
    periods = sentinel_periods(Catalog(spark, tables_dir))
    return periods.select(
        "job_id",
        "period_start",
        F.array_join("all_codes", ",").alias("codes"),
        F.array_join("missing_values", ",").alias("missing_values"),
    )


def values_outside_code_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean observations whose value is no code in force that day nor a sentinel."""
    c = Catalog(spark, tables_dir)
    parsed, codes, _ = _codes(c)
    return P.codes_in_force(_observations(c), codes, P.sentinel_lists(parsed))


def code_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many clean observations use each code of a delivery's code list or sentinels.

    One row per delivery with a code list and per distinct code (codes that never occur
    get 0), so curators see unused codes and the weight of each category.  Observations
    are counted per ``(job_id, value)`` with map-side aggregation before meeting the
    (small) code table.
    """
    c = Catalog(spark, tables_dir)
    parsed, codes, _ = _codes(c)
    listed = codes.select("job_id", "code").unionByName(
        P.sentinel_lists(parsed).join(codes.select("job_id").distinct(), "job_id").select(
            "job_id", F.explode("sentinels").alias("code")
        )
    ).where(F.col("code").isNotNull()).distinct()
    counts = _observations(c).groupBy("job_id", F.col("value").alias("code")).agg(F.count("*").alias("observations"))
    return listed.join(counts, ["job_id", "code"], "left").select(
        "job_id", "code", F.coalesce(F.col("observations"), F.lit(0)).cast("bigint").alias("observations")
    )


def late_arrivals(spark: SparkSession, tables_dir: str, grace_minutes: int = 60) -> DataFrame:
    """Per delivery: lines that arrived more than ``grace_minutes`` after its first line, and how late.

    Late chunks hold a delivery back from validation; this shows which deliveries had
    them.  ``late_lines`` counts distinct lines, ``max_delay_minutes`` is the latest
    arrival after the first.  Lines are counted per time of arrival first, as those of a
    chunk share it, so the largest delivery never lands in one task.
    """
    lines = Catalog(spark, tables_dir).delivery_lines.select("job_id", "line_no", "received_at").distinct()
    chunks = lines.groupBy("job_id", "received_at").agg(F.count("*").alias("n"))
    first = chunks.groupBy("job_id").agg(F.min("received_at").alias("first_at"))
    delay = (F.unix_micros("received_at") - F.unix_micros("first_at")) / 60_000_000
    timed = chunks.join(first, "job_id").select("job_id", "n", delay.alias("delay"))
    grouped = timed.groupBy("job_id").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("delay") > grace_minutes, F.col("n")).otherwise(0)).alias("late_lines"),
        F.max("delay").alias("max_delay_minutes"),
    )
    return grouped.select("job_id", "lines", "late_lines", F.round("max_delay_minutes", 3).alias("max_delay_minutes"))


def localized_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Norwegian texts of each delivered document."""
    parsed = parsed_deliveries(Catalog(spark, tables_dir).deliveries).where("parsed")
    measure = F.get(F.col("d.measureVariables"), 0)
    return parsed.select(
        "job_id",
        no_text(F.col("d.populationDescription")).alias("population"),
        no_text(measure["name"]).alias("measure_label"),
        no_text(measure["description"]).alias("measure_description"),
    )


def canonical_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored type name of each delivered data type; unknown names pass through."""
    parsed = parsed_deliveries(Catalog(spark, tables_dir).deliveries).where("parsed")
    data_type = F.get(F.col("d.measureVariables"), 0)["dataType"]
    return parsed.where(data_type.isNotNull()).select(
        "job_id", data_type.alias("data_type"), canonical_type_names(data_type).alias("stored_type")
    )


def overlapping_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells of EVENT deliveries that start before an earlier spell of the unit ended."""
    obs = _observations(Catalog(spark, tables_dir)).where(F.col("temporality") == "EVENT")
    return P.overlapping_spells(obs)

# Reference SQL (DuckDB, tables registered as views under their names).

DOCUMENT_FACTS_SQL = """
SELECT job_id,
       CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' THEN doc ->> '$.temporalityType' END AS t,
       CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' THEN doc ->> '$.measureVariables[0].dataType' END AS dt,
       json_valid(doc) AND json_type(doc) = 'OBJECT' AS parsed
FROM deliveries
"""

LINE_FIELDS_SQL = """
WITH l AS (SELECT DISTINCT ON (job_id, line_no) job_id, line_no, line FROM delivery_lines),
     s AS (SELECT job_id, line_no, string_split(line, ';') AS p FROM l)
SELECT job_id, line_no,
       CASE WHEN len(p) = 5 AND p[5] = '' THEN nullif(p[1], '') END AS unit_id,
       CASE WHEN len(p) = 5 AND p[5] = '' THEN nullif(p[2], '') END AS value,
       CASE WHEN len(p) = 5 AND p[5] = '' THEN nullif(p[3], '') END AS start,
       CASE WHEN len(p) = 5 AND p[5] = '' THEN nullif(p[4], '') END AS stop,
       NOT (len(p) = 5 AND p[5] = '') AS malformed
FROM s
"""

LINE_DAY_NUMBERS_SQL = f"""
WITH f AS ({LINE_FIELDS_SQL})
SELECT job_id, line_no,
       CASE WHEN regexp_full_match(substr(start, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN date_diff('day', DATE '1970-01-01', CAST(try_strptime(substr(start, 1, 10), '%Y-%m-%d') AS DATE)) END
            AS start_days,
       CASE WHEN regexp_full_match(substr(stop, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN date_diff('day', DATE '1970-01-01', CAST(try_strptime(substr(stop, 1, 10), '%Y-%m-%d') AS DATE)) END
            AS stop_days
FROM f WHERE NOT malformed
"""

DUPLICATE_KEYS_SQL = f"""
WITH d AS ({DOCUMENT_FACTS_SQL}),
     u AS (SELECT job_id, t FROM d
           WHERE parsed AND t IN ('FIXED', 'STATUS', 'ACCUMULATED', 'EVENT')
             AND dt IN ('STRING', 'LONG', 'DOUBLE', 'DATE')),
     f AS ({LINE_FIELDS_SQL})
SELECT f.job_id, f.unit_id, CASE WHEN u.t = 'FIXED' THEN NULL ELSE f.start END AS start,
       count(DISTINCT f.line_no) AS lines
FROM f JOIN u USING (job_id)
WHERE NOT f.malformed AND f.unit_id IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT f.line_no) >= 2
"""

LATE_ARRIVALS_SQL = """
WITH l AS (SELECT DISTINCT job_id, line_no, received_at FROM delivery_lines),
     f AS (SELECT job_id, min(received_at) AS first_at FROM l GROUP BY job_id),
     d AS (SELECT l.job_id, (epoch_us(l.received_at) - epoch_us(f.first_at)) / 60000000.0 AS delay
           FROM l JOIN f USING (job_id))
SELECT job_id, count(*) AS lines, count(*) FILTER (WHERE delay > 60) AS late_lines,
       round(max(delay), 3) AS max_delay_minutes
FROM d GROUP BY job_id
"""

STORED_TYPE_NAMES_SQL = f"""
WITH d AS ({DOCUMENT_FACTS_SQL})
SELECT job_id, dt AS data_type,
       CASE dt WHEN 'STRING' THEN 'String' WHEN 'LONG' THEN 'Long' WHEN 'DOUBLE' THEN 'Double'
               WHEN 'DATE' THEN 'Instant' ELSE dt END AS stored_type
FROM d WHERE parsed AND dt IS NOT NULL
"""

USABLE_DELIVERIES_SQL = f"""
SELECT job_id, t, dt FROM ({DOCUMENT_FACTS_SQL})
WHERE parsed AND t IN ('FIXED', 'STATUS', 'ACCUMULATED', 'EVENT') AND dt IN ('STRING', 'LONG', 'DOUBLE', 'DATE')
"""

LINE_DATES_SQL = f"""
SELECT f.*, u.t, u.dt,
       CASE WHEN regexp_full_match(f.start, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(f.start AS DATE) END AS sd,
       CASE WHEN regexp_full_match(f.stop, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(f.stop AS DATE) END AS td
FROM ({LINE_FIELDS_SQL}) f JOIN ({USABLE_DELIVERIES_SQL}) u USING (job_id)
"""

LINE_RULES_SQL = f"""
WITH j AS ({LINE_DATES_SQL}),
     k AS (SELECT *,
                  (start IS NOT NULL AND sd IS NULL) OR (stop IS NOT NULL AND td IS NULL) AS bad_date,
                  CASE dt WHEN 'LONG' THEN regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL
                          WHEN 'DOUBLE' THEN regexp_full_match(value, '-?[0-9]+([.][0-9]+)?')
                          WHEN 'DATE' THEN regexp_full_match(value, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                                           AND TRY_CAST(value AS DATE) IS NOT NULL
                          ELSE true END AS value_ok
           FROM j)
SELECT job_id, line_no, 'malformed' AS rule FROM k WHERE malformed
UNION ALL SELECT job_id, line_no, 'empty_id' FROM k WHERE NOT malformed AND unit_id IS NULL
UNION ALL SELECT job_id, line_no, 'empty_value' FROM k WHERE NOT malformed AND value IS NULL
UNION ALL SELECT job_id, line_no, 'bad_value' FROM k WHERE NOT malformed AND value IS NOT NULL AND NOT value_ok
UNION ALL SELECT job_id, line_no, 'bad_date' FROM k WHERE NOT malformed AND bad_date
UNION ALL SELECT job_id, line_no, 'date_range' FROM k
          WHERE NOT malformed AND (coalesce(sd NOT BETWEEN DATE '1880-04-14' AND DATE '2059-09-18', false)
                                   OR coalesce(td NOT BETWEEN DATE '1880-04-14' AND DATE '2059-09-18', false))
UNION ALL SELECT job_id, line_no, 'shape' FROM k
          WHERE NOT malformed AND NOT bad_date AND NOT coalesce(CASE t
                WHEN 'FIXED' THEN sd IS NULL AND td IS NOT NULL
                WHEN 'STATUS' THEN sd IS NOT NULL AND td IS NOT NULL AND sd = td
                WHEN 'ACCUMULATED' THEN sd IS NOT NULL AND td IS NOT NULL AND td >= sd
                WHEN 'EVENT' THEN sd IS NOT NULL AND (td IS NULL OR td >= sd) END, false)
"""

CLEAN_OBSERVATIONS_SQL = f"""
WITH j AS ({LINE_DATES_SQL}),
     bad AS (SELECT DISTINCT job_id, line_no FROM ({LINE_RULES_SQL}))
SELECT j.job_id, j.line_no, j.unit_id, j.value,
       CASE WHEN dt = 'LONG' THEN CAST(value AS BIGINT) END AS value_long,
       CASE WHEN dt = 'DOUBLE' THEN CAST(value AS DOUBLE) END AS value_double,
       CASE WHEN dt = 'DATE' THEN CAST(date_diff('day', DATE '1970-01-01', CAST(value AS DATE)) AS INTEGER) END AS value_date,
       CAST(date_diff('day', DATE '1970-01-01', sd) AS SMALLINT) AS start_epoch_days,
       CAST(date_diff('day', DATE '1970-01-01', td) AS SMALLINT) AS stop_epoch_days,
       CASE WHEN t IN ('STATUS', 'ACCUMULATED') THEN substr(start, 1, 4) END AS start_year
FROM j ANTI JOIN bad USING (job_id, line_no)
"""

YEARLY_UNITS_SQL = f"""
WITH o AS ({CLEAN_OBSERVATIONS_SQL})
SELECT job_id, start_year, count(DISTINCT unit_id) AS units FROM o WHERE start_year IS NOT NULL GROUP BY ALL
"""

DATA_COVERAGE_SQL = f"""
WITH o AS ({CLEAN_OBSERVATIONS_SQL}), u AS ({USABLE_DELIVERIES_SQL})
SELECT job_id,
       CAST(CASE WHEN max(u.t) = 'FIXED' THEN -25567 ELSE min(start_epoch_days) END AS INTEGER) AS coverage_start,
       CAST(max(greatest(start_epoch_days, stop_epoch_days)) AS INTEGER) AS coverage_latest
FROM o JOIN u USING (job_id) GROUP BY job_id
"""

SNAPSHOT_DAYS_SQL = f"""
WITH o AS ({CLEAN_OBSERVATIONS_SQL}), u AS ({USABLE_DELIVERIES_SQL}),
     d AS (SELECT DISTINCT o.job_id, CAST(start_epoch_days AS INTEGER) AS day FROM o JOIN u USING (job_id) WHERE u.t = 'STATUS')
SELECT job_id, string_agg(CAST(day AS VARCHAR), ',' ORDER BY day) AS status_dates, CAST(count(*) AS INTEGER) AS n_dates
FROM d GROUP BY job_id
"""

DOCUMENT_FAULTS_SQL = """
WITH raw AS (SELECT job_id, doc, coalesce(json_valid(doc), false) AS v FROM deliveries),
     p AS (SELECT job_id, v AND json_type(CASE WHEN v THEN doc END) = 'OBJECT' AS parsed, CASE WHEN v THEN doc END AS doc FROM raw),
     d AS (
       SELECT job_id, parsed,
         CASE WHEN parsed THEN json_transform(doc, '{
           "temporalityType": "VARCHAR", "sensitivityLevel": "VARCHAR",
           "populationDescription": [{"languageCode": "VARCHAR", "value": "VARCHAR"}],
           "identifierVariables": [{"unitType": "VARCHAR"}],
           "measureVariables": [{"name": [{"languageCode": "VARCHAR", "value": "VARCHAR"}],
                                 "description": [{"languageCode": "VARCHAR", "value": "VARCHAR"}],
                                 "dataType": "VARCHAR", "unitType": "VARCHAR",
                                 "valueDomain": {"codeList": [{"code": "VARCHAR", "validFrom": "VARCHAR",
                                                               "categoryTitle": [{"languageCode": "VARCHAR", "value": "VARCHAR"}]}],
                                                 "sentinelAndMissingValues": [{"code": "VARCHAR",
                                                               "categoryTitle": [{"languageCode": "VARCHAR", "value": "VARCHAR"}]}]}}]
         }') END AS t,
         CASE WHEN parsed THEN json_keys(doc) END AS keys
       FROM p),
     m AS (SELECT *, t.measureVariables[1] AS mv FROM d),
     r AS (
       SELECT job_id, 'unparsable' AS rule FROM m WHERE NOT parsed
       UNION ALL SELECT job_id, 'missing_field' FROM m WHERE parsed AND (
           t.temporalityType IS NULL OR t.sensitivityLevel IS NULL OR t.populationDescription IS NULL
           OR t.identifierVariables IS NULL OR t.measureVariables IS NULL OR mv.dataType IS NULL OR mv.valueDomain IS NULL)
       UNION ALL SELECT job_id, 'bad_enum' FROM m WHERE parsed AND (
           coalesce(t.temporalityType NOT IN ('FIXED', 'STATUS', 'ACCUMULATED', 'EVENT'), false)
           OR coalesce(mv.dataType NOT IN ('STRING', 'LONG', 'DOUBLE', 'DATE'), false))
       UNION ALL SELECT job_id, 'missing_no_text' FROM m WHERE parsed AND (
           (t.populationDescription IS NOT NULL AND len(list_filter(t.populationDescription, lambda x: x.languageCode = 'no')) = 0)
           OR (mv.name IS NOT NULL AND len(list_filter(mv.name, lambda x: x.languageCode = 'no')) = 0)
           OR (mv.description IS NOT NULL AND len(list_filter(mv.description, lambda x: x.languageCode = 'no')) = 0)
           OR coalesce(list_bool_or(list_transform(mv.valueDomain.codeList,
                 lambda c: c.categoryTitle IS NOT NULL AND len(list_filter(c.categoryTitle, lambda x: x.languageCode = 'no')) = 0)), false)
           OR coalesce(list_bool_or(list_transform(mv.valueDomain.sentinelAndMissingValues,
                 lambda c: c.categoryTitle IS NOT NULL AND len(list_filter(c.categoryTitle, lambda x: x.languageCode = 'no')) = 0)), false))
       UNION ALL SELECT job_id, 'empty_code_list' FROM m WHERE parsed AND mv.valueDomain.codeList IS NOT NULL AND len(mv.valueDomain.codeList) = 0
       UNION ALL SELECT job_id, 'missing_valid_from' FROM m WHERE parsed
           AND coalesce(list_bool_or(list_transform(mv.valueDomain.codeList, lambda c: c.validFrom IS NULL)), false)
       UNION ALL SELECT job_id, 'unknown_field' FROM m WHERE parsed AND len(list_filter(keys, lambda k: k NOT IN (
           'temporalityType', 'sensitivityLevel', 'subjectFields', 'populationDescription',
           'spatialCoverageDescription', 'dataRevision', 'identifierVariables', 'measureVariables'))) > 0
       UNION ALL SELECT DISTINCT job_id, 'unknown_unit_type' FROM (
           SELECT job_id, unnest(list_concat(list_transform(t.identifierVariables, lambda v: v.unitType), [mv.unitType])) AS ut
           FROM m WHERE parsed) u
         WHERE ut IS NOT NULL AND ut NOT IN (SELECT unit_type FROM unit_types))
SELECT DISTINCT job_id, rule FROM r
"""

FAULT_REPORT_SQL = f"""
SELECT job_id, 'rows' AS source, rule, count(*) AS n FROM ({LINE_RULES_SQL}) GROUP BY job_id, rule
UNION ALL
SELECT job_id, 'keys', 'duplicate_key', count(*) FROM ({DUPLICATE_KEYS_SQL}) GROUP BY job_id
UNION ALL
SELECT job_id, 'metadata', rule, 1 FROM ({DOCUMENT_FAULTS_SQL})
"""

IMPORT_GATE_SQL = f"""
WITH i AS (SELECT job_id FROM deliveries WHERE operation IN ('ADD', 'CHANGE')),
     v AS (SELECT job_id, sum(n) AS n FROM ({FAULT_REPORT_SQL}) GROUP BY job_id),
     l AS (SELECT DISTINCT job_id FROM delivery_lines)
SELECT i.job_id, coalesce(v.n, 0) = 0 AND l.job_id IS NOT NULL AS accepted, CAST(coalesce(v.n, 0) AS BIGINT) AS violations
FROM i LEFT JOIN v USING (job_id) LEFT JOIN l USING (job_id)
"""

CODE_ENTRIES_SQL = """
WITH d AS (SELECT job_id,
                  CASE WHEN json_valid(doc) AND json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT'
                       THEN json_transform(doc, '{"measureVariables": [{"valueDomain": {
                              "codeList": [{"code": "VARCHAR", "validFrom": "VARCHAR", "validUntil": "VARCHAR"}],
                              "sentinelAndMissingValues": [{"code": "VARCHAR"}]}}]}') END AS t
           FROM deliveries),
     l AS (SELECT job_id, t.measureVariables[1].valueDomain.codeList AS codes FROM d
           WHERE len(t.measureVariables[1].valueDomain.codeList) > 0
             AND NOT list_bool_or(list_transform(t.measureVariables[1].valueDomain.codeList, lambda c: c.validFrom IS NULL))),
     e AS (SELECT job_id, unnest(codes) AS c, unnest(generate_series(0, len(codes) - 1)) AS pos FROM l)
SELECT job_id, CAST(pos AS INTEGER) AS pos, c.code AS code,
       date_diff('day', DATE '1970-01-01', CASE WHEN regexp_full_match(c.validFrom, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(c.validFrom AS DATE) END) AS f,
       date_diff('day', DATE '1970-01-01', CASE WHEN regexp_full_match(c.validUntil, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(c.validUntil AS DATE) END) AS u,
       c.validUntil IS NULL AS open
FROM e
"""

VALIDITY_PERIODS_SQL = f"""
WITH cd AS ({CODE_ENTRIES_SQL}),
     b AS (SELECT job_id, f AS b FROM cd UNION SELECT job_id, u + 1 FROM cd WHERE u IS NOT NULL),
     p AS (SELECT job_id, b AS period_start, lead(b) OVER (PARTITION BY job_id ORDER BY b) - 1 AS period_stop,
                  row_number() OVER (PARTITION BY job_id ORDER BY b) - 1 AS seq
           FROM b WHERE b IS NOT NULL),
     k AS (SELECT job_id, bool_or(open) AS keep FROM cd GROUP BY job_id)
SELECT p.job_id, CAST(period_start AS INTEGER) AS period_start, CAST(period_stop AS INTEGER) AS period_stop, CAST(seq AS INTEGER) AS seq
FROM p JOIN k USING (job_id) WHERE period_stop IS NOT NULL OR keep
"""

PERIOD_CODES_SQL = f"""
WITH cd AS ({CODE_ENTRIES_SQL}), p AS ({VALIDITY_PERIODS_SQL})
SELECT p.job_id, p.period_start, coalesce(string_agg(cd.code, ',' ORDER BY cd.pos), '') AS codes,
       CAST(count(cd.pos) AS INTEGER) AS n_codes
FROM p LEFT JOIN cd ON cd.job_id = p.job_id AND cd.f <= p.period_start
                    AND (cd.u IS NULL OR (p.period_stop IS NOT NULL AND p.period_stop <= cd.u))
GROUP BY p.job_id, p.period_start
"""

PERIOD_CODES_WITH_SENTINELS_SQL = f"""
WITH pc AS ({PERIOD_CODES_SQL}),
     s AS (SELECT job_id,
                  list_transform(json_transform(doc -> '$.measureVariables[0].valueDomain.sentinelAndMissingValues',
                                                '[{{"code": "VARCHAR"}}]'), lambda x: x.code) AS sent
           FROM deliveries
           WHERE json_valid(doc) AND json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT')
SELECT pc.job_id, pc.period_start,
       concat_ws(',', nullif(pc.codes, ''), nullif(array_to_string(coalesce(s.sent, []), ','), '')) AS codes,
       array_to_string(coalesce(s.sent, []), ',') AS missing_values
FROM pc LEFT JOIN s USING (job_id)
"""

DOCUMENT_FIELDS_SQL = """
WITH p AS (SELECT job_id,
                  coalesce(json_valid(doc), false) AND json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT' AS parsed,
                  CASE WHEN json_valid(doc) THEN doc END AS doc
           FROM deliveries)
SELECT job_id, parsed,
       CASE WHEN parsed THEN doc ->> '$.temporalityType' END AS temporality_type,
       CASE WHEN parsed THEN doc ->> '$.measureVariables[0].dataType' END AS data_type,
       CASE WHEN parsed THEN doc ->> '$.identifierVariables[0].unitType' END AS unit_type,
       CASE WHEN parsed THEN doc ->> '$.measureVariables[0].unitType' END AS measure_unit_type,
       CASE WHEN parsed THEN CAST(json_array_length(doc -> '$.measureVariables[0].valueDomain.codeList') AS INTEGER) END AS code_count,
       CASE WHEN parsed THEN CAST(json_array_length(doc -> '$.measureVariables[0].valueDomain.sentinelAndMissingValues') AS INTEGER) END
           AS sentinel_count,
       CASE WHEN parsed THEN array_to_string(json_transform(doc -> '$.dataRevision.temporalEnd.successors', '["VARCHAR"]'), ',') END
           AS successors
FROM p
"""

NORWEGIAN_TEXTS_SQL = """
WITH p AS (SELECT job_id,
                  json_transform(doc, '{"populationDescription": [{"languageCode": "VARCHAR", "value": "VARCHAR"}],
                                        "measureVariables": [{"name": [{"languageCode": "VARCHAR", "value": "VARCHAR"}],
                                                              "description": [{"languageCode": "VARCHAR", "value": "VARCHAR"}]}]}') AS t
           FROM deliveries
           WHERE coalesce(json_valid(doc), false) AND json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT')
SELECT job_id,
       list_filter(t.populationDescription, lambda x: x.languageCode = 'no')[1].value AS population,
       list_filter(t.measureVariables[1].name, lambda x: x.languageCode = 'no')[1].value AS measure_label,
       list_filter(t.measureVariables[1].description, lambda x: x.languageCode = 'no')[1].value AS measure_description
FROM p
"""
