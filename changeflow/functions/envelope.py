"""Self-describing JSON envelopes for report changes.

Each message carries a ``schema`` part describing three fields (``status`` as
string, the measure as double, ``agntnum`` as string) and a ``payload`` part with
the values: ``status`` is the text ``"true"`` or ``"false"``.  The measure is
always published under the field name ``sumIPIFPS``, which is what consumers of
both reports read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Record name consumers of the report topics expect in the envelope schema.
RECORD_NAME = "com.flink.message"
MEASURE_FIELD = "sumIPIFPS"


def _field(kind: str, name: str) -> Column:
    return F.struct(F.lit(kind).alias("type"), F.lit(False).alias("optional"), F.lit(name).alias("field"))


def envelope(status: Column, measure: Column, agent: Column, record_name: str = RECORD_NAME) -> Column:
    schema = F.struct(
        F.lit("struct").alias("type"),
        F.array(_field("string", "status"), _field("double", MEASURE_FIELD), _field("string", "agntnum"))
        .alias("fields"),
        F.lit(False).alias("optional"),
        F.lit(record_name).alias("name"),
    )
    payload = F.struct(
        F.when(status, F.lit("true")).otherwise(F.lit("false")).alias("status"),
        measure.cast("double").alias(MEASURE_FIELD),
        agent.alias("agntnum"),
    )
    return F.to_json(F.struct(schema.alias("schema"), payload.alias("payload")))
