import pytest


@pytest.fixture()
def texts(spark):
    """Builds a documents table from a list of texts (or nulls), numbered from 0."""
    def build(values, **columns):
        schema = "doc_id long, text string" + "".join(f", {c} string" for c in columns)
        rows = [(i, v, *(columns[c][i] for c in columns)) for i, v in enumerate(values)]
        return spark.createDataFrame(rows, schema)
    return build
