"""Partial counts per load add up to the counts of the whole tables."""

from __future__ import annotations

from collections import Counter

from acctlake.operators.aggregates import exact_distinct_usernames
from acctlake.plans import summaries
from acctlake.schema import CREDENCIAL, USUARIO
from acctlake.sources.tables import read_input


def test_a_report_after_a_load_reads_only_its_rows(spark, sf001, workdir):
    stored = {spec: read_input(spark, sf001, spec.name) for spec in (USUARIO, CREDENCIAL)}
    cuts = {spec: df.agg({spec.primary_key: "max"}).first()[0] for spec, df in stored.items()}
    summary = f"{workdir}/summary"
    for first, last in ((0, 0.5), (0.5, 0.9), (0.9, 1)):
        for spec, df in stored.items():
            key = df[spec.primary_key]
            part = df.where((key > int(first * cuts[spec])) & (key <= int(last * cuts[spec])))
            part.write.mode("append").parquet(f"{workdir}/{spec.name}.parquet")
        found = summaries.account_totals(spark, workdir, summary)
    whole = summaries.account_totals(spark, workdir)
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, whole.collect()))
    partials = spark.read.parquet(summary)
    assert partials.select("hasta").where("tabla = 'usuario'").distinct().count() == 3
    exact = exact_distinct_usernames(read_input(spark, workdir, "usuario")).first()[0]
    assert abs(summaries.distinct_usernames(spark, summary) - exact) < 0.03 * exact

    # Nothing new: the files of the summary stay as they are.
    summaries.count_new_rows(spark, workdir, summary)
    assert spark.read.parquet(summary).count() == partials.count()
