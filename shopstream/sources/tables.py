"""Readers for the feed dumps.

A data folder holds one Parquet dataset per feed, named ``<feed>.parquet``
(a file or a folder of part files).  Schemas are explicit: the jobs never
infer, so a stray column or type change fails loudly at the scan instead of
deep inside a plan.  Batch reads let Catalyst push filters and column
pruning into the Parquet scan; stream reads treat every new file of the
feed as new input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _TS = T.StringType(), T.LongType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _text(*names: str) -> list[tuple[str, T.DataType]]:
    return [(n, _S) for n in names]


IMAGE = T.ArrayType(T.StructType([T.StructField("name", _S), T.StructField("value", _S)]))

SCHEMAS: dict[str, T.StructType] = {
    # posts received by the log collector
    "log_lines": _struct(("line_id", _L), ("recv_ts", _TS), ("collector", _S), ("body", _S)),
    # startup topic
    "launch_feed": _struct(("msg_id", _L), ("arrival_ts", _TS),
                           *_text("mid", "uid", "appid", "area", "os", "ch", "type", "vs"),
                           ("ts", _L)),
    # event topic
    "action_feed": _struct(("msg_id", _L), ("arrival_ts", _TS),
                           *_text("mid", "uid", "appid", "area", "os", "ch", "type", "evid",
                                  "pgid", "npgid", "itemid"),
                           ("ts", _L)),
    # change log of the shop database
    "binlog_entries": _struct(("entry_id", _L), ("log_file", _S), ("log_pos", _L),
                              ("execute_ts", _TS), ("db_name", _S), ("table_name", _S),
                              ("entry_type", _S), ("event_type", _S),
                              ("row_images", T.ArrayType(IMAGE))),
    # order topic (all values text)
    "order_feed": _struct(("msg_id", _L), ("arrival_ts", _TS),
                          *_text("id", "province_id", "consignee", "order_comment",
                                 "consignee_tel", "order_status", "payment_way", "user_id",
                                 "img_url", "total_amount", "expire_time", "delivery_address",
                                 "create_time", "operate_time", "tracking_no",
                                 "parent_order_id", "out_trade_no", "trade_body")),
    # order line topic
    "order_detail_feed": _struct(("msg_id", _L), ("arrival_ts", _TS),
                                 *_text("id", "order_id", "sku_name", "sku_id", "order_price",
                                        "img_url", "sku_num")),
    # user topic: inserts and updates
    "user_feed": _struct(("msg_id", _L), ("arrival_ts", _TS),
                         *_text("id", "login_name", "user_level", "birthday", "gender")),
    # fixed province list
    "provinces": _struct(("province_id", T.IntegerType()), ("province_name", _S),
                         ("region_name", _S), ("area_code", _S)),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir \
        else f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one feed with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one feed: each new Parquet file is new input.

    ``<feed>.parquet`` may be a single file (picked from ``data_dir`` by
    name) or a folder that producers keep adding part files to.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isdir(path) or "://" in path:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
