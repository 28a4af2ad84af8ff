"""Schemas, topic names and message templates of the posting flow."""

from __future__ import annotations

from pyspark.sql import types as T

# Record envelope as Spark's Kafka source delivers it.
HEADER = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
])
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", T.ArrayType(HEADER)),
])

# Topic names of the flow.
REQUEST_TOPIC = "orchestrator.posting.request"
REPARTITION_TOPIC = "posting.booking.repartition"
BOOKING_REQUEST_TOPIC = "posting.booking.request"
RESPONSE_TOPIC = "booking.posting.response"
CONFIRMATION_TOPIC = "posting.orchestrator.response"
CHANGELOG_TOPIC = "postingservice-correlation-store-changelog"

# Table names of the exported topic logs.
REQUEST_LOG = "posting_request_log"
RESPONSE_LOG = "booking_response_log"
STORE_CHANGELOG = "correlation_store_changelog"

# Fixed texts the flow writes: the booking id suffix, the payload prefixes of
# booking requests and confirmations (the misspelling is part of the wire
# format), the text Java prints for a null, the stand-in booking service's
# reply, the status names and the producer's type header.
BOOKING_ID_SUFFIX = "-b"
BOOKING_REQUEST_PREFIX = "Booking request for "
CONFIRMATION_PREFIX = "Posting complted for "
NULL_TEXT = "null"
STUB_PAYLOAD = "Successfully booked"
STATUS_NAMES = ("SUCCESS", "FAIL")
TYPE_HEADER = "__TypeId__"

# Typed record prefix shared by all decoded frames.
REC_COLUMNS = ["rec_key", "rec_partition", "rec_offset", "rec_ts"]

POSTING_REQUEST = T.StructType([
    T.StructField("eventTime", T.LongType()),
    T.StructField("paymentUID", T.StringType()),
    T.StructField("correlationId", T.StringType()),
    T.StructField("payload", T.StringType()),
])
BOOKING_REQUEST = T.StructType([
    T.StructField("bookingRequestId", T.StringType()),
    T.StructField("payload", T.StringType()),
])
BOOKING_RESPONSE = T.StructType([
    T.StructField("bookingRequestId", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("payload", T.StringType()),
])
POSTING_CONFIRMATION = T.StructType([
    T.StructField("eventTime", T.LongType()),
    T.StructField("correlationId", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("status", T.StringType()),
])
