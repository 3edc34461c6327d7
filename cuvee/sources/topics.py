"""Topics of ``(key, value)`` records, with a Kafka backend and a file backend.

``KafkaTopic`` hands servers, topic, offsets and SASL settings to Spark's Kafka connector; it needs the
connector on the classpath. ``FileTopic`` keeps records as Parquet files in one folder and is read and
written by Spark's own file source and sink; it is not a broker and has no offsets of its own. Give
each file topic one kind of writer: once a streaming sink has written a folder (``_spark_metadata``),
readers ignore files a batch write adds.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from cuvee.schema import TOPIC_SCHEMA

#: Files in a micro-batch unless told otherwise, so that a failed one repeats little work.
DEFAULT_FILES_PER_TRIGGER = 1000

RECORD_SCHEMA = T.StructType([T.StructField("key", T.BinaryType(), True), T.StructField("value", T.BinaryType(), True)])


@dataclass
class KafkaTopic:
    """A Kafka topic reached over SASL/SSL (or plain text when ``security_protocol`` says so)."""
    servers: str
    topic: str
    security_protocol: str = "SASL_SSL"
    sasl_mechanism: str = "PLAIN"
    username: str | None = None
    password: str | None = None
    extra: dict[str, str] = field(default_factory=dict)

    def client_options(self) -> dict[str, str]:
        opts = {"kafka.bootstrap.servers": self.servers, "kafka.security.protocol": self.security_protocol}
        if self.security_protocol.startswith("SASL"):
            opts["kafka.sasl.mechanism"] = self.sasl_mechanism
            opts["kafka.sasl.jaas.config"] = (
                "org.apache.kafka.common.security.plain.PlainLoginModule required "
                f"username='{self.username or ''}' password='{self.password or ''}';")
        opts.update(self.extra)
        return opts

    def read_options(self, starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None) -> dict:
        opts = dict(self.client_options(), subscribe=self.topic, startingOffsets=starting_offsets)
        if max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
        return opts

    def read_stream(self, spark: SparkSession, starting_offsets: str = "earliest",
                    max_offsets_per_trigger: int | None = None) -> DataFrame:
        return spark.readStream.format("kafka").options(**self.read_options(starting_offsets,
                                                                             max_offsets_per_trigger)).load()

    def read(self, spark: SparkSession) -> DataFrame:
        opts = dict(self.client_options(), subscribe=self.topic, startingOffsets="earliest", endingOffsets="latest")
        return spark.read.format("kafka").options(**opts).load()

    def publish(self, records: DataFrame) -> None:
        records.select("key", "value").write.format("kafka").options(**self.client_options()) \
            .option("topic", self.topic).save()

    def sink(self, records: DataFrame) -> DataStreamWriter:
        return records.select("key", "value").writeStream.format("kafka") \
            .options(**self.client_options()).option("topic", self.topic)


@dataclass
class FileTopic:
    """A topic kept as Parquet files under ``path``."""
    path: str
    schema: T.StructType = TOPIC_SCHEMA

    def _reader(self, reader):
        return reader.schema(self.schema)

    def read_stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        reader = self._reader(spark.readStream)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._reader(spark.read).parquet(self.path)

    def publish(self, records: DataFrame) -> None:
        records.select("key", "value").write.mode("append").parquet(self.path)

    def sink(self, records: DataFrame) -> DataStreamWriter:
        return records.select("key", "value").writeStream.format("parquet").option("path", self.path)


def table_path_pattern(tables_dir: str, name: str) -> str:
    """A pattern that matches only the named table, be it a single Parquet file or a folder of them.

    Spark streams files from folders or from patterns; a pattern is what works for both.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def table_topic(tables_dir: str, name: str, schema: T.StructType = TOPIC_SCHEMA) -> FileTopic:
    """A topic reader's export, one of the tables in a folder, as a topic."""
    return FileTopic(table_path_pattern(tables_dir, name), schema)
