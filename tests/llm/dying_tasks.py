"""Round-trip a token store and WARC archives while every write task fails its first attempt."""

import sys
from importlib import import_module
from pathlib import Path

from pyspark import TaskContext

from offerlens.llm import token_shards, warc_reader, warc_writer
from offerlens.session import build_session


def fail_first_write(module_name):
    """Wrap a module's `_write_file` so that each task's first attempt fails after one batch."""

    def write_file(*args):
        def iter_batches():
            for batch in args[-1]:
                yield batch
                if TaskContext.get().attemptNumber() == 0:
                    raise RuntimeError("stopped by the test")

        return import_module(module_name)._write_file(*args[:-1], iter_batches())

    return write_file


def main(output_dir: Path, tokenizer_file: str) -> None:
    spark_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10",
        "spark.sql.shuffle.partitions": "2",
    }
    spark = build_session("local[2, 2]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    docs = spark.range(100, numPartitions=2).selectExpr(
        "id AS doc_id", "repeat('a ', int(id)) AS text"
    )
    for module in (token_shards, warc_writer):
        module._write_file = fail_first_write(module.__name__)

    token_shards.write_tokens(
        docs, str(output_dir / "tokens"), tokenizer_file, end_id=1
    )
    tokens = token_shards.read_tokens(spark, str(output_dir / "tokens")).drop("ids")
    assert sorted(tokens.collect()) == [
        (n, n * (n + 1) // 2, n + 1) for n in range(100)
    ]
    assert len(list(output_dir.glob("tokens/part-000000-*"))) == 2

    pages = docs.selectExpr("doc_id AS page_id", "'a://b' AS url", "text AS html")
    assert warc_writer.write_warc(pages, str(output_dir / "warc")) == 100
    records = warc_reader.read_warc(spark, str(output_dir / "warc")).filter(
        "page_id IS NOT NULL"
    )
    assert sorted(records.select("page_id", "payload_bytes").collect()) == [
        (n, 2 * n) for n in range(100)
    ]
    assert len(list(output_dir.glob("warc/*.draft"))) == 2


if __name__ == "__main__":
    main(Path(sys.argv[1]), sys.argv[2])
