import math

import duckdb


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(norm(x) for x in r) for r in df.select(*cols).collect()), key=repr)


def duck(tables_dir: str, sql: str, cols: list[str], tables=("incident_rows",)):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    got = con.sql(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    return sorted((tuple(norm(x) for x in r) for r in got), key=repr)
