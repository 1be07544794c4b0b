"""Landing person messages as a flat table, one micro-batch at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velostream.functions.json import object_ok, parse_object, utf8
from velostream.operators import persons
from velostream.sinks.tables import create_external_table, quote_name
from velostream.streaming.epochs import append_epoch, replace_epoch
from velostream.streaming.run import start

PERSON_TABLE_DDL = ("topic STRING, `partition` INT, `offset` BIGINT, name STRING, country STRING, "
                    "city STRING, age INT, epoch_id BIGINT")


def create_person_table(spark: SparkSession, name: str, location: str) -> None:
    """Create the database and the external Parquet person table (by epoch) if absent."""
    create_external_table(spark, name, PERSON_TABLE_DDL, location, ["epoch_id"])


def ingest_batch(batch: DataFrame, epoch_id: int, table: str, rejects_path: str) -> None:
    """Append one micro-batch's valid person rows to ``table``; reject the rest.

    Rows of epoch ``n`` replace the ``epoch_id=n`` partition of the table and of the rejects, so
    that a replayed batch adds no duplicate rows, wherever its earlier attempt had stopped.
    """
    flat = persons.flatten(batch)
    replace_epoch(flat.filter(~F.col("valid_json")).select("topic", "partition", "offset", "raw_value"),
                 rejects_path, epoch_id)
    # A named partition is the only one that the statement overwrites.
    batch.sparkSession.sql(
        f"INSERT OVERWRITE TABLE {quote_name(table)} PARTITION (epoch_id = {int(epoch_id)}) BY NAME "
        "SELECT * FROM {people}",
        people=flat.filter("valid_json").select(*persons.PERSON_COLUMNS))


def start_person_ingest(messages: DataFrame, table: str, rejects_path: str, checkpoint: str) -> StreamingQuery:
    """Append each micro-batch's valid person rows to ``table`` by column name (see
    :func:`ingest_batch`); records that are not JSON objects go to ``rejects_path``."""
    return start(messages.writeStream.option("checkpointLocation", checkpoint)
                 .foreachBatch(lambda batch, epoch: ingest_batch(batch, epoch, table, rejects_path))
                 .trigger(availableNow=True), messages.sparkSession)


def read_person_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*persons.PERSON_COLUMNS)


# Field extraction a batch job states in SQL over a micro-batch view. JSON is the value where it is an
# object, and null where it is malformed.
MICROBATCH_FIELDS_SQL = """
SELECT `offset`, `partition`, CAST(value AS STRING) AS VALUE,
       get_json_object(JSON, '$.name') AS NAME,
       get_json_object(JSON, '$.address.country') AS COUNTRY,
       get_json_object(JSON, '$.address.city') AS CITY,
       CASE WHEN get_json_object(JSON, '$.age') RLIKE '^-?[0-9]+$'
            THEN try_cast(get_json_object(JSON, '$.age') AS INT) END AS AGE
FROM {view}
"""


def start_microbatch_sql(messages: DataFrame, view: str, out_path: str, checkpoint: str,
                         shared: bool = False) -> StreamingQuery:
    """Expose each micro-batch as views and extract person fields with SQL.

    The batch is a view of its own session, and a global temporary view (``global_temp.<view>``) for
    every session of the application; ``shared`` says which of them the extraction reads.
    """
    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        text = utf8(F.col("value"))
        exposed = batch.withColumn("JSON", F.when(object_ok(parse_object(text, ["name"])), text))
        exposed.createOrReplaceTempView(view)
        exposed.createOrReplaceGlobalTempView(view)
        source = f"global_temp.{quote_name(view)}" if shared else quote_name(view)
        append_epoch(batch.sparkSession.sql(MICROBATCH_FIELDS_SQL.format(view=source)), out_path, epoch_id)

    return start(messages.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(on_batch).trigger(availableNow=True), messages.sparkSession)
