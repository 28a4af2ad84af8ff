"""Two end-to-end scenarios, from wire records to published records."""

import json
import os

from pyspark.sql import functions as F

from ledgerlink.plans import batch
from ledgerlink.schemas import ENVELOPE


def _write_logs(spark, folder, requests, responses):
    def env(rows, topic):
        return spark.createDataFrame(
            [(k.encode(), json.dumps(v).encode(), topic, 0, i, None, 0, []) for i, (k, v) in enumerate(rows)],
            ENVELOPE).withColumn("timestamp", F.timestamp_millis(F.lit(1_790_000_000_000) + F.col("offset") * 1000))
    env(requests, "orchestrator.posting.request").write.parquet(os.path.join(folder, "posting_request_log.parquet"))
    env(responses, "booking.posting.response").withColumn(
        "timestamp", F.col("timestamp") + F.expr("INTERVAL 1 SECOND")) \
        .write.parquet(os.path.join(folder, "booking_response_log.parquet"))


def test_single_round_trip(spark, tmp_path):
    # Payment ids, correlation ids and texts are made up for the test.
    folder = str(tmp_path)
    _write_logs(spark, folder,
                [("rent-0726", {"eventTime": 1790000000000, "paymentUID": "rent-0726", "correlationId": "trace-88f",
                                "payload": "Rent for July"})],
                [("rent-0726-b", {"bookingRequestId": "rent-0726-b", "status": "SUCCESS",
                                  "payload": "entered in the ledger"})])
    rows = {r.out_topic: r for r in batch.post_payments_batch(spark, folder).collect()}
    br = rows["posting.booking.request"]
    assert (br.rec_key, br.bookingRequestId, br.payload) == ("rent-0726-b", "rent-0726-b",
                                                             "Booking request for rent-0726")
    pc = rows["posting.orchestrator.response"]
    assert (pc.rec_key, pc.correlationId, pc.payload, pc.status) == ("rent-0726", "trace-88f",
                                                                     "Posting complted for rent-0726", "SUCCESS")
    assert pc.eventTime is not None


def test_round_trip_through_the_stand_in_service(spark, tmp_path):
    # Made-up payment for the test.
    folder = str(tmp_path)
    _write_logs(spark, folder,
                [("fee-31", {"eventTime": 1790000000000, "paymentUID": "fee-31", "correlationId": "trace-90a",
                         "payload": "gym membership"})], [])
    stub = batch.respond_to_bookings(spark, folder).first()
    assert (stub.rec_key, stub.bookingRequestId, stub.status, stub.payload) == ("fee-31-b", "fee-31-b", "SUCCESS",
                                                                                "Successfully booked")
    conf = batch.round_trip_through_stub(spark, folder).first()
    assert (conf.rec_key, conf.correlationId, conf.payload, conf.status) == ("fee-31", "trace-90a", "Posting complted for fee-31",
                                                                             "SUCCESS")
