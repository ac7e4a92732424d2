"""Declared schemas of the ten source tables.

Ids are 64-bit, frames 32-bit, timestamps UTC.  Reading with these schemas
instead of inferring them keeps every job independent of how a snapshot
happened to be written.
"""

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_B = T.BooleanType()
_TS = T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLE_SCHEMAS = {
    "engine_project": _struct(("id", _L), ("name", _S), ("created_date", _TS)),
    "engine_label": _struct(("id", _L), ("name", _S), ("project_id", _L), ("type", _S)),
    "engine_task": _struct(
        ("id", _L), ("project_id", _L), ("data_id", _L), ("name", _S), ("mode", _S),
        ("created_date", _TS),
    ),
    "engine_data": _struct(("id", _L), ("size", _I), ("storage", _S), ("deleted_frames", _S)),
    "engine_image": _struct(
        ("data_id", _L), ("frame", _I), ("path", _S), ("width", _I), ("height", _I)
    ),
    "engine_segment": _struct(
        ("id", _L), ("task_id", _L), ("start_frame", _I), ("stop_frame", _I)
    ),
    "engine_job": _struct(
        ("id", _L), ("segment_id", _L), ("stage", _S), ("state", _S), ("updated_date", _TS)
    ),
    "engine_labeledshape": _struct(
        ("job_id", _L), ("label_id", _L), ("frame", _I), ("type", _S), ("occluded", _B),
        ("z_order", _I), ("points", _S), ("source", _S),
    ),
    "engine_labeledtrack": _struct(
        ("id", _L), ("job_id", _L), ("label_id", _L), ("frame", _I), ("source", _S)
    ),
    "engine_trackedshape": _struct(
        ("track_id", _L), ("frame", _I), ("type", _S), ("occluded", _B), ("outside", _B),
        ("points", _S),
    ),
}

TABLE_NAMES = tuple(TABLE_SCHEMAS)

# The log of job changes, which only the reports over time read.
CHANGE_SCHEMA = _struct(("id", _L), ("job_id", _L), ("stage", _S), ("state", _S), ("updated_date", _TS))

# Integer column used to split a table into parallel range reads.
SPLIT_COLUMNS = {
    "engine_project": "id",
    "engine_label": "id",
    "engine_task": "id",
    "engine_data": "id",
    "engine_image": "data_id",
    "engine_segment": "id",
    "engine_job": "id",
    "engine_labeledshape": "job_id",
    "engine_labeledtrack": "id",
    "engine_trackedshape": "track_id",
}

EXPORT_SCHEMA = _struct(("file_name", _S), ("class", _S), ("points", _S))
