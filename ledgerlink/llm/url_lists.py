"""Filter captured pages by dated URL lists, as the lists stood when each page was fetched.

List entries say from which day on a list holds a domain, or no longer does.
They become validity intervals, and each capture is joined to the interval that
its day lies in. The join is on (domain, month): a month has at most 31 intervals
of one list and domain, so a capture never meets more, and the captures of one
busy host are spread over months and, within one, can be split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: The host within a URL's authority part. The rest may hold anything: captures are full of URLs that strict parsers refuse.
_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#\\]*@)?(\[[^\]/?#\\]*\]|[^/?#\\:\s]*)"


def domains(url: Column) -> Column:
    """The host of a URL, in lower case, and every domain it belongs to; empty for text that is no URL."""
    host = F.rtrim(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit("."))
    parts = F.split(host, r"\.")
    every = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, k, F.size(parts)), "."))
    return F.when(host != "", every).otherwise(F.array().cast("array<string>"))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list, domain, since, until) from entries of (list, domain, day, listed); ``until`` is the first day without.

    Of several entries of a day the one that lists wins. Entries with a null take no part.
    """
    days = (entries.select("list", F.lower("domain").alias("domain"), F.to_date("day").alias("since"), "listed").na.drop()
            .groupBy("list", "domain", "since").agg(F.max("listed").alias("listed")))
    later = Window.partitionBy("list", "domain").orderBy("since")
    return days.withColumn("until", F.lead("since").over(later)).filter("listed").drop("listed")


def judge_captures(captures: DataFrame, entries: DataFrame, id_col: str, url_col: str, time_col: str) -> DataFrame:
    """(id, url, fetched, lists, allowed) of each capture: the lists that held its host or a parent domain that day.

    Captures without a readable URL or a time are on no list and allowed. Equal captures give one row.
    """
    seen = captures.select(F.col(id_col).alias(id_col), F.col(url_col).alias("url"), F.col(time_col).alias("fetched"))
    keyed = (seen.withColumn("day", F.to_date("fetched")).withColumn("month", F.trunc("day", "month"))
             .withColumn("domain", F.explode_outer(domains(F.col("url")))))
    # An open interval ends with the last capture.
    end = seen.agg(F.max(F.to_date("fetched")).alias("last"))
    months = (validity_intervals(entries).join(F.broadcast(end))  # one row
              .withColumn("stop", F.least(F.coalesce(F.date_sub("until", 1), "last"), "last")).filter("since <= stop")
              .withColumn("month", F.explode(F.sequence(F.trunc("since", "month"), F.trunc("stop", "month"),
                                                        F.expr("interval 1 month"))))
              .select("list", F.col("domain").alias("listed_domain"), F.col("month").alias("in_month"), "since", "stop"))
    met = keyed.join(months, (F.col("domain") == F.col("listed_domain")) & (F.col("month") == F.col("in_month"))
                     & F.col("day").between(F.col("since"), F.col("stop")), "left")
    return (met.groupBy(id_col, "url", "fetched").agg(F.sort_array(F.collect_set("list")).alias("lists"))
            .withColumn("allowed", F.size("lists") == 0))
