"""Document exports: one JSON document per row, written to a new folder."""

from pyspark.sql import DataFrame


def write_json_documents(docs: DataFrame, path: str) -> None:
    """Write one JSON document per row (JSON Lines part files) into the new folder ``path``."""
    docs.write.mode("errorifexists").json(path)
