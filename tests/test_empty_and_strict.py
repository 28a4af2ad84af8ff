"""Flows over logs without records, and the policy that stops on an unmatched response."""

import pytest

from ledgerlink.plans import batch
from ledgerlink.schemas import ENVELOPE


@pytest.fixture(scope="module")
def empty_logs(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("posting_request_log", "booking_response_log", "correlation_store_changelog"):
        spark.createDataFrame([], ENVELOPE).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    batch.repartition_by_key, batch.correlate_responses, batch.strict_correlate, batch.post_payments_batch,
    batch.resume_from_changelog])
def test_empty_logs_give_no_rows(spark, empty_logs, job):
    assert job(spark, empty_logs).count() == 0


@pytest.mark.parametrize("action", [lambda d: d.first(), lambda d: d.limit(3).collect(), lambda d: d.count()])
def test_strict_fails_under_every_action(spark, sf0001, action):
    with pytest.raises(Exception, match="response with nothing pending: booking id .*, partition"):
        action(batch.strict_correlate(spark, sf0001))


def test_strict_returns_pairs_without_orphans(spark, sf0001):
    pairs = batch.correlate_responses(spark, sf0001)
    nothing = spark.createDataFrame([], "rec_ts long, rec_partition int, rec_offset long, rec_key string")
    assert batch.strict(pairs, nothing).count() == pairs.count() > 0
