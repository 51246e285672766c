"""Predefined queries over a folder of tables, each with the signature `(spark, data_dir)`.

A query reads its tables, runs a job or report with fixed arguments, and returns a DataFrame. Jobs
write to a new folder under `spark.checkpoint.dir` and return the output read back from it. Where a
query can be expressed in SQL, `sql/<query>.sql` holds the DuckDB equivalent, and the tests compare
the two results.
"""

from importlib.resources import files
from string import Template


def load_sql(name: str) -> str:
    """Load `sql/<name>.sql`, recursively expanding each `${...}` into the subquery it names."""
    template = Template(
        files(__name__).joinpath("sql", f"{name}.sql").read_text("utf-8")
    )
    subqueries = {
        identifier: f"(\n{load_sql(identifier)})"
        for identifier in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
