"""Merged accounts meet the constraints that duplicates broke, and stay as they are when merged again."""

from __future__ import annotations

import pytest

from acctlake.plans import quality
from acctlake.sources.tables import read_input


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_merged_accounts_have_no_duplicates_left(spark, sf0001, odd, workdir, name):
    first = quality.merge_duplicate_accounts(spark, odd if name == "odd" else sf0001, f"{workdir}/a")
    assert first.where("usuarios > 1").count() > 0
    assert quality.unique_violations(spark, f"{workdir}/a").count() == 0
    assert quality.illegal_activations(spark, f"{workdir}/a").count() == 0
    quality.merge_duplicate_accounts(spark, f"{workdir}/a", f"{workdir}/b")
    for table in ("usuario", "credencial_acceso"):
        before, after = (sorted(map(str, read_input(spark, f"{workdir}/{run}", table).collect())) for run in "ab")
        assert before == after
