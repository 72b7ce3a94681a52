"""Built-in queries over a data directory: ``(spark, data_dir)`` functions returning a DataFrame.

Each applies the library to the standard tables and serves as a usage example for other tables.
Queries write their artifacts under ``output``, by default a new directory in
``spark.checkpoint.dir``. Where a result can be expressed in SQL, ``sql/<query>.sql`` provides a
DuckDB reference implementation that is independent of the Spark code.
"""

from importlib import resources


def load_expected_sql(query_name: str) -> str:
    """Load the DuckDB SQL for a query's expected result, over views named after the tables.

    An ``-- include <name>`` line expands to the shared definitions in ``sql/shared/<name>.sql``.
    """
    sql = (resources.files(__name__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
    return "\n".join(
        (
            load_expected_sql(f"shared/{line.split()[-1]}")
            if line.startswith("-- include ")
            else line
        )
        for line in sql.splitlines()
    )
