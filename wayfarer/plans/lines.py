"""Analyses of kept extract lines: raw columns the fact table does not carry.

Ports, carriers, flight numbers, classes of admission and admitted-until dates are not
fact columns, so these analyses read the kept lines of passing extracts
(``StagedExtracts.passing_lines``): one line per admission, NaN as NULL, with the
arrival and departure dates already derived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.cleaning import null_invalid_age
from wayfarer.functions.codes import to_int_code
from wayfarer.functions.dates import stay_days
from wayfarer.operators.lookups import lookup_left, lookup_left_many
from wayfarer.operators.staging import FACT_TABLE_SQL
from wayfarer.plans.arrivals import PERCENTILE_ACCURACY


def _count(alias: str = "admissions") -> Column:
    return F.count(F.lit(1)).alias(alias)


def _year_month(date: Column) -> list[Column]:
    return [F.year(date).cast("int").alias("arrival_year"), F.month(date).cast("int").alias("arrival_month")]


def arrivals_by_port(lines: DataFrame, ports: DataFrame) -> DataFrame:
    """Admissions per arrival month and exact port text, with the port label."""
    agg = lines.groupBy(*_year_month(F.col("arrival_date")), "i94port").agg(_count())
    return lookup_left(agg, ports, "i94port", "port_name").select(
        "arrival_year", "arrival_month", "i94port", "port_name", "admissions"
    )


def daily_port_counts(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("i94port").isNotNull()).groupBy("i94port", "arrival_date").agg(_count())


def rolling_7day_arrivals_by_port(lines: DataFrame) -> DataFrame:
    """Daily admissions per port and the total of that day and the six calendar days before.

    The window runs over one row per port and day, and its frame is a range of day
    numbers, so days without admissions count as 0 without being materialised.
    """
    daily = daily_port_counts(lines).withColumn("_day", F.unix_date("arrival_date"))
    w = Window.partitionBy("i94port").orderBy("_day").rangeBetween(-6, 0)
    return daily.select("i94port", "arrival_date", "admissions", F.sum("admissions").over(w).alias("admissions_7d"))


def busiest_ports_per_day(lines: DataFrame, ports: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` ports with most admissions per arrival date, ties by code text."""
    daily = daily_port_counts(lines)
    w = Window.partitionBy("arrival_date").orderBy(F.desc("admissions"), F.asc("i94port"))
    top = daily.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return lookup_left(top, ports, "i94port", "port_name").select(
        "arrival_date", F.col("rank").cast("int"), "i94port", "port_name", "admissions"
    )


def flight_load_by_airline(lines: DataFrame) -> DataFrame:
    """Distinct flights (flight number and day), air admissions and admissions per flight.

    Two aggregations instead of a distinct count: the first collapses lines to one row
    per flight, the second counts flights; both combine partially before shuffling.
    """
    air = lines.filter((F.col("i94mode") == 1) & F.col("airline").isNotNull() & F.col("fltno").isNotNull())
    per_flight = air.groupBy("airline", *_year_month(F.col("arrival_date")), "fltno", "arrival_date").agg(_count())
    agg = per_flight.groupBy("airline", "arrival_year", "arrival_month").agg(
        F.count(F.lit(1)).alias("flights"), F.sum("admissions").alias("admissions")
    )
    return agg.withColumn("per_flight", F.col("admissions") / F.col("flights"))


def unknown_port_codes(lines: DataFrame, ports: DataFrame) -> DataFrame:
    """Port texts that match no port code exactly, with admissions and a near-match flag.

    Port codes are text and some carry leading zeros or trailing blanks, so a port may
    miss its label only because of blanks or case; ``near_match`` is true when trimming
    blanks and upper-casing both sides would match a code.
    """
    agg = lines.filter(F.col("i94port").isNotNull()).groupBy("i94port").agg(_count())
    unknown = agg.join(ports.select(F.col("code").alias("_code")), F.col("i94port") == F.col("_code"), "left_anti")
    near = ports.select(F.upper(F.trim("code")).alias("_near")).distinct()
    out = unknown.join(near, F.upper(F.trim(unknown["i94port"])) == near["_near"], "left")
    return out.select("i94port", "admissions", F.col("_near").isNotNull().alias("near_match"))


def port_month_over_month(lines: DataFrame) -> DataFrame:
    """Monthly admissions per exact port text beside the previous calendar month's."""
    from wayfarer.plans.arrivals import month_over_month

    dated = lines.select("i94port", *_year_month(F.col("arrival_date")))
    return month_over_month(dated, "i94port")


def _clean_age(lines: DataFrame) -> Column:
    return null_invalid_age(F.col("i94bir"))


def approx_age_quantiles_by_visa_type(lines: DataFrame) -> DataFrame:
    """Approximate age quartiles per class of admission."""
    aged = lines.select("visatype", _clean_age(lines).alias("age")).filter(F.col("age").isNotNull())
    agg = aged.groupBy("visatype").agg(
        _count("ages"), F.percentile_approx("age", [0.25, 0.5, 0.75], PERCENTILE_ACCURACY).alias("_q")
    )
    return agg.select(
        "visatype",
        "ages",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )


def admitted_until(c: Column) -> Column:
    """The admitted-until date from ``MMddyyyy`` text; ``D/S``, NULL and invalid dates give NULL."""
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "MMddyyyy"))


def overstays_by_visa_type(lines: DataFrame, as_of: str = "2016-12-31") -> DataFrame:
    """Per class of admission, departures after the admitted-until date and open stays past it."""
    until = admitted_until(F.col("dtaddto"))
    departure = F.col("departure_date")
    d = F.lit(as_of).cast("date")
    agg = lines.groupBy("visatype").agg(
        _count(),
        F.count_if(until.isNotNull()).alias("with_until"),
        F.count_if(until.isNotNull() & (departure > until)).alias("departed_late"),
        F.count_if(until.isNotNull() & departure.isNull() & (until < d)).alias("still_present"),
    )
    share = F.when(
        F.col("with_until") > 0, (F.col("departed_late") + F.col("still_present")) / F.col("with_until")
    )
    return agg.withColumn("overstay_share", share)


def visa_type_mix_by_residence(lines: DataFrame) -> DataFrame:
    """Share of each class of admission among a residence code's admissions."""
    res = to_int_code(F.col("i94res")).alias("i94res")
    agg = lines.select(res, "visatype").filter(F.col("i94res").isNotNull()).groupBy("i94res", "visatype").agg(_count())
    total = F.sum("admissions").over(Window.partitionBy("i94res"))
    return agg.withColumn("share", F.col("admissions") / total)


def stay_by_port_and_channel(lines: DataFrame, ports: DataFrame, channels: DataFrame) -> DataFrame:
    """Exact median stay in days per port text and entry channel.

    Lines without a departure or with one before the arrival are left out. The median keeps
    one count per distinct stay, so a busy port needs no more memory than a quiet one.
    """
    stay = stay_days(F.col("departure_date"), F.col("arrival_date"))
    stays = lines.select("i94port", to_int_code(F.col("i94mode")).alias("i94mode"), stay.alias("stay")).filter("stay >= 0")
    agg = stays.groupBy("i94port", "i94mode").agg(_count("stays"), F.median("stay").alias("median_stay"))
    labelled = lookup_left_many(agg, [(ports, "i94port", "port_name", None), (channels, "i94mode", "entry_channel", None)])
    return labelled.select("i94port", "i94mode", "port_name", "entry_channel", "stays", "median_stay")


# Reference SQL (DuckDB) over the passing_lines CTE of operators.staging.FACT_TABLE_SQL.

ARRIVALS_BY_PORT_SQL = FACT_TABLE_SQL + """
SELECT d.arrival_year, d.arrival_month, d.i94port, p.port_name, d.admissions
FROM (SELECT CAST(year(arrival_date) AS INTEGER) AS arrival_year, CAST(month(arrival_date) AS INTEGER) AS arrival_month,
             i94port, count(*) AS admissions FROM passing_lines GROUP BY 1, 2, 3) d
LEFT JOIN port_codes p ON p.code = d.i94port
"""

ROLLING_7DAY_ARRIVALS_BY_PORT_SQL = FACT_TABLE_SQL + """
SELECT i94port, arrival_date, admissions,
       sum(admissions) OVER (PARTITION BY i94port ORDER BY arrival_date
                             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS admissions_7d
FROM (SELECT i94port, arrival_date, count(*) AS admissions FROM passing_lines
      WHERE i94port IS NOT NULL GROUP BY 1, 2)
"""

BUSIEST_PORTS_PER_DAY_SQL = FACT_TABLE_SQL + """
SELECT d.arrival_date, d.rank, d.i94port, p.port_name, d.admissions FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY arrival_date ORDER BY admissions DESC, i94port) AS INTEGER) AS rank
    FROM (SELECT arrival_date, i94port, count(*) AS admissions FROM passing_lines
          WHERE i94port IS NOT NULL GROUP BY 1, 2)) d
LEFT JOIN port_codes p ON p.code = d.i94port
WHERE d.rank <= 3
"""

FLIGHT_LOAD_BY_AIRLINE_SQL = FACT_TABLE_SQL + """
SELECT airline, CAST(year(arrival_date) AS INTEGER) AS arrival_year, CAST(month(arrival_date) AS INTEGER) AS arrival_month,
       count(DISTINCT (fltno, arrival_date)) AS flights, count(*) AS admissions,
       count(*) / count(DISTINCT (fltno, arrival_date)) AS per_flight
FROM passing_lines WHERE i94mode = 1 AND airline IS NOT NULL AND fltno IS NOT NULL
GROUP BY 1, 2, 3
"""

OVERSTAYS_BY_VISA_TYPE_SQL = FACT_TABLE_SQL + """
, dated AS (SELECT visatype, departure_date,
                   CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}')
                        THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS until
            FROM passing_lines)
SELECT visatype, count(*) AS admissions, count(until) AS with_until,
       count_if(until IS NOT NULL AND departure_date > until) AS departed_late,
       count_if(until IS NOT NULL AND departure_date IS NULL AND until < DATE '2016-12-31') AS still_present,
       CASE WHEN count(until) > 0 THEN (count_if(until IS NOT NULL AND departure_date > until)
            + count_if(until IS NOT NULL AND departure_date IS NULL AND until < DATE '2016-12-31')) / count(until) END
            AS overstay_share
FROM dated GROUP BY visatype
"""

VISA_TYPE_MIX_BY_RESIDENCE_SQL = FACT_TABLE_SQL + """
SELECT i94res, visatype, admissions, admissions / sum(admissions) OVER (PARTITION BY i94res) AS share
FROM (SELECT CAST(trunc(i94res) AS INTEGER) AS i94res, visatype, count(*) AS admissions
      FROM passing_lines WHERE i94res IS NOT NULL GROUP BY 1, 2)
"""

UNKNOWN_PORT_CODES_SQL = FACT_TABLE_SQL + """
SELECT i94port, count(*) AS admissions,
       upper(trim(i94port)) IN (SELECT upper(trim(code)) FROM port_codes) AS near_match
FROM passing_lines WHERE i94port IS NOT NULL AND i94port NOT IN (SELECT code FROM port_codes)
GROUP BY i94port
"""

PORT_MONTH_OVER_MONTH_SQL = FACT_TABLE_SQL + """
, counts AS (SELECT i94port, CAST(year(arrival_date) AS INTEGER) AS arrival_year,
                    CAST(month(arrival_date) AS INTEGER) AS arrival_month, count(*) AS admissions,
                    year(arrival_date) * 12 + month(arrival_date) - 1 AS idx
             FROM passing_lines GROUP BY 1, 2, 3, 5),
loaded AS (SELECT DISTINCT idx FROM counts)
SELECT c.i94port, c.arrival_year, c.arrival_month, c.admissions,
       CASE WHEN p.admissions IS NOT NULL THEN p.admissions WHEN l.idx IS NOT NULL THEN 0 END AS previous_admissions,
       c.admissions - CASE WHEN p.admissions IS NOT NULL THEN p.admissions WHEN l.idx IS NOT NULL THEN 0 END AS change
FROM counts c
LEFT JOIN counts p ON p.i94port = c.i94port AND p.idx = c.idx - 1
LEFT JOIN loaded l ON l.idx = c.idx - 1
WHERE c.i94port IS NOT NULL
"""

STAY_BY_PORT_AND_CHANNEL_SQL = FACT_TABLE_SQL + """
SELECT d.i94port, d.i94mode, p.port_name, c.entry_channel, d.stays, d.median_stay
FROM (SELECT i94port, TRY_CAST(trunc(i94mode) AS INTEGER) AS i94mode, count(*) AS stays,
             CAST(median(departure_date - arrival_date) AS DOUBLE) AS median_stay
      FROM passing_lines WHERE departure_date >= arrival_date GROUP BY 1, 2) d
LEFT JOIN port_codes p ON p.code = d.i94port
LEFT JOIN entry_channel_codes c ON c.code = d.i94mode
"""
