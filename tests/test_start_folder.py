"""Jobs of an application that starts where Spark cannot make its default warehouse and then changes its folder.

All jobs run in one process of their own, since a session keeps the folder it was started in.
"""

from __future__ import annotations

import json
import os
import subprocess
import sys
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pyspark import SparkContext
from reelrank.session import is_default_warehouse

USERS, MOVIES = range(1, 31), range(1, 21)


def write_tables(data: str) -> None:
    """Two in three of all members and movies have a rating and a playback; the last two movies have one title."""
    day = lambda n: datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days=n)
    pairs = [(u, m) for u in USERS for m in MOVIES if (u + m * m) % 3]
    ratings = [{"user_id": u, "movie_id": m, "rating": 1 + (u * m) % 9 / 2, "rated_at": day(u + m), "ingested_at": day(u + m)} for u, m in pairs]
    movies = [{"movie_id": m, "title": f"Film {min(m, 19)} (1999)", "genres": ("Drama", "Comedy|Drama")[m % 2], "updated_at": day(0)} for m in MOVIES]
    tables = {
        "ratings": ratings,
        "movies": movies,
        "members": [{"user_id": u, "signup_at": day(0), "country": "DE", "birth_year": 1990, "plan": "basic"} for u in USERS],
        "movie_credits": [{"movie_id": m, "person_id": m % 4, "person_name": f"P{m % 4}", "role": "cast", "billing_order": 1} for m in MOVIES],
        "raw_rating_lines": [{"file_name": "a.csv", "line_no": n, "line": line}
                             for n, line in enumerate(["userId,movieId,rating,timestamp", "1,2,3.5,1700000000"], 1)],
        "watch_events": [{"event_id": n, "user_id": u, "movie_id": m, "event_type": "play", "event_at": day(u), "received_at": day(u),
                          "position_sec": 0, "device": "web"} for n, (u, m) in enumerate(pairs)],
    }
    os.mkdir(data)
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows)
        for i, field in enumerate(table.schema):
            if field.name in ("billing_order", "position_sec", "birth_year"):
                table = table.set_column(i, field.name, table[i].cast(pa.int32()))
        pq.write_table(table, f"{data}/{name}.parquet")
    with open(f"{data}/ratings.csv", "w") as f:
        f.writelines(["userId,movieId,rating,timestamp\n", *(f"{r['user_id']},{r['movie_id']},{r['rating']},1700000000\n" for r in ratings)])
    with open(f"{data}/movies.csv", "w") as f:
        f.writelines(["movieId,title,genres\n", *(f"{m['movie_id']},{m['title']},{m['genres']}\n" for m in movies)])


@pytest.fixture(scope="module")
def outcomes(tmp_path_factory):
    top = tmp_path_factory.mktemp("jobs")
    start = top / "start"
    start.mkdir()
    (start / "spark-warehouse").write_text("a file, so that no folder of this name can be made")
    write_tables(str(top / "data"))
    path = os.pathsep.join(p for p in sys.path if p)
    subprocess.run([sys.executable, os.path.abspath(__file__), str(top)], cwd=start, env=os.environ | {"PYTHONPATH": path}, check=True, timeout=900)
    return json.loads((top / "outcomes.json").read_text())


def test_default_warehouse_is_known_by_its_uri(tmp_path, monkeypatch):
    start = tmp_path / "with space"
    start.mkdir()
    monkeypatch.chdir(start)
    monkeypatch.setattr(SparkContext, "_jvm", None)
    assert is_default_warehouse((start / "spark-warehouse").as_uri()) and not is_default_warehouse((tmp_path / "spark-warehouse").as_uri())
