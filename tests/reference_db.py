"""The tables of a data folder as DuckDB views."""

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ("card_txns", "model_scores", "alert_ledger", "model_registry", "ml_experiments"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return con
