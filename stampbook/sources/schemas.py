"""Fixed schemas of the ledger tables (never inferred)."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


EVENT_ADD_OBJECT = _s(
    ("id", StringType()),
    ("user", StringType()),
    ("transaction_hash", StringType()),
    ("chain_id", IntegerType()),
    ("object_cid", StringType()),
    ("timestamp", LongType()),
)

EVENT_ADD_SET_OBJECT = _s(
    ("id", StringType()),
    ("user", StringType()),
    ("set_cid", StringType()),
    ("object_cid", StringType()),
    ("chain_id", IntegerType()),
    ("transaction_hash", StringType()),
    ("timestamp", LongType()),
)

EVENT_ADD_SET = _s(
    ("id", StringType()),
    ("user", StringType()),
    ("set_cid", StringType()),
    ("chain_id", IntegerType()),
    ("transaction_hash", StringType()),
    ("timestamp", LongType()),
)

HEARTBEAT = _s(("id", StringType()), ("timestamp", LongType()))

PORTFOLIO = ArrayType(_s(("id", StringType()), ("weight", DoubleType())))

DATASET_RECORDS = _s(
    ("dataset", StringType()),
    ("owner", StringType()),
    ("record_type", StringType()),
    ("seq", IntegerType()),
    ("int_value", LongType()),
    ("float_value", DoubleType()),
    ("str_value", StringType()),
    ("salt", StringType()),
    ("portfolio", PORTFOLIO),
    ("bin_value", BinaryType()),
    ("ts", StringType()),
)

# Records appended from a feed of events, as stored beside the other dataset records.
FEED_RECORDS = _s(*[(f.name, f.dataType) for f in DATASET_RECORDS], ("event_id", LongType()), ("cid", StringType()))

# Messages committed in batches, one transaction for each conversation; pos is the place in it.
MESSAGE_BATCHES = _s(
    ("conv_id", LongType()),
    ("turn", LongType()),
    ("set_cid", StringType()),
    ("object_cid", StringType()),
    ("transaction_hash", StringType()),
    ("pos", LongType()),
    ("user", StringType()),
    ("chain_id", IntegerType()),
    ("timestamp", LongType()),
)

RECEIPT_LOG = _s(
    ("log_index", IntegerType()),
    ("event", StringType()),
    ("user", StringType()),
    ("set_cid", StringType()),
    ("object_cid", StringType()),
    ("timestamp", StringType()),
)

CHAIN_RECEIPTS = _s(
    ("transaction_hash", StringType()),
    ("chain_id", IntegerType()),
    ("block_number", LongType()),
    ("block_timestamp", StringType()),
    ("status", IntegerType()),
    ("sender", StringType()),
    ("logs", ArrayType(RECEIPT_LOG)),
)

MATCH_CRITERIA = _s(
    ("criteria_id", LongType()),
    ("pos", IntegerType()),
    ("object_cid", StringType()),
    ("timestamp", LongType()),
)

SET_NAMES = _s(("owner", StringType()), ("name", StringType()))

# Dataset document as written by save_dataset_documents: payloads stay raw JSON text.
DATASET_DOCUMENT = _s(
    ("name", StringType()),
    ("owner", StringType()),
    ("cid", StringType()),
    ("record_type_name", StringType()),
    ("records", ArrayType(_s(("data", StringType()), ("cid", StringType())))),
    ("timestamps", ArrayType(StringType())),
)

DOCUMENTS = _s(
    ("doc_id", LongType()),
    ("text", StringType()),
    ("lang", StringType()),
    ("source", StringType()),
    ("n_chars", LongType()),
)

LINEITEM = _s(
    ("l_orderkey", LongType()),
    ("l_partkey", LongType()),
    ("l_suppkey", LongType()),
    ("l_linenumber", IntegerType()),
    ("l_quantity", DoubleType()),
    ("l_extendedprice", DoubleType()),
    ("l_discount", DoubleType()),
    ("l_tax", DoubleType()),
    ("l_returnflag", StringType()),
    ("l_linestatus", StringType()),
    ("l_shipdate", TimestampNTZType()),
)

ORDERS = _s(
    ("o_orderkey", LongType()),
    ("o_custkey", LongType()),
    ("o_orderstatus", StringType()),
    ("o_totalprice", DoubleType()),
    ("o_orderdate", TimestampNTZType()),
    ("o_orderpriority", StringType()),
)

SET_CLAIMS = _s(("user", StringType()), ("set_cid", StringType()), ("cid_sum", StringType()))

OBJECT_CLAIMS = _s(("user", StringType()), ("object_cid", StringType()), ("ts", StringType()))

EVENTS = _s(
    ("event_id", LongType()),
    ("ts", TimestampNTZType()),
    ("user_id", LongType()),
    ("event_type", StringType()),
    ("value", DoubleType()),
    ("props", StringType()),
)

CONVERSATIONS = _s(("conv_id", LongType()), ("turn", LongType()), ("role", StringType()), ("text", StringType()))

PAGES = _s(("page_id", LongType()), ("url", StringType()), ("html", StringType()))

TABLES = {
    "event_add_object": EVENT_ADD_OBJECT,
    "event_add_set_object": EVENT_ADD_SET_OBJECT,
    "event_add_set": EVENT_ADD_SET,
    "mirror_add_set_object": EVENT_ADD_SET_OBJECT,
    "last_batch_processing_time": HEARTBEAT,
    "dataset_records": DATASET_RECORDS,
    "chain_receipts": CHAIN_RECEIPTS,
    "match_criteria": MATCH_CRITERIA,
    "set_names": SET_NAMES,
    "set_claims": SET_CLAIMS,
    "object_claims": OBJECT_CLAIMS,
    "documents": DOCUMENTS,
    "pages": PAGES,
    "lineitem": LINEITEM,
    "orders": ORDERS,
    "events": EVENTS,
    "conversations": CONVERSATIONS,
    "message_batches": MESSAGE_BATCHES,
}
