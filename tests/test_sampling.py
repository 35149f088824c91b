"""Tests for stratified backlog sampling: stratum coverage and exact sample sizes."""

from collections import defaultdict

import pytest
from slidetally.plans import planning
from slidetally.sources.files import create_local_df
from tests.support import query_with_shared_ctes, rows


def test_trial_sample_covers_every_stratum(spark, messy):
    strata = defaultdict(set)
    samples = defaultdict(dict)
    for *stratum, file_id, image in query_with_shared_ctes(
        messy, 'SELECT type, "convert", id, image FROM backlog'
    ):
        strata[tuple(stratum)].add((file_id, image))
    sizes = {
        stratum: len({file_id for file_id, _ in files})
        for stratum, files in strata.items()
    }
    for *stratum, rank, size, file_id, image in rows(
        planning.stratified_trial_sample(spark, messy)
    ):
        assert (file_id, image) in strata[tuple(stratum)] and size == sizes[
            tuple(stratum)
        ]
        samples[tuple(stratum)][file_id] = rank
    assert {stratum: sorted(ranks.values()) for stratum, ranks in samples.items()} == {
        stratum: [1, 2, 3][:size] for stratum, size in sizes.items()
    }
