"""A small warehouse of edge-case rows. All data, including the malformed records, is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wordloom.sources.warehouse import SCHEMAS

NEW_YEAR = datetime(2025, 1, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_WORDS = "ul glo Brathel DORÉVI the ré stu stub stuck mp3 2018 é x_y a𠀂b wen dru jor bon".split()


def write_warehouse(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every warehouse table as Parquet, using an empty table where no rows are given."""
    folder.mkdir(exist_ok=True)
    for name, schema_ddl in SCHEMAS.items():
        fields = [column.split() for column in schema_ddl.split(",")]
        schema = pa.schema(
            [(field, _ARROW_TYPES[data_type]) for field, data_type in fields]
        )
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def timestamp_at(minutes: float) -> datetime:
    """Return the timestamp the given number of minutes after NEW_YEAR."""
    return NEW_YEAR + timedelta(minutes=minutes)


def build_edge_case_rows() -> dict[str, list[tuple]]:
    """Build edge-case rows, keyed by table name.

    Covers nulls, duplicates, ties, unusual names, a large file, unlisted files and extreme offsets.
    """
    rng = random.Random(7)

    def random_text(max_words: int) -> str:
        weights = [1 / rank for rank in range(1, len(_WORDS) + 1)]
        words = rng.choices(_WORDS, weights, k=rng.randint(0, max_words))
        return rng.choice([" ", ", ", "-"]).join(words)

    names = ["a.txt", "A.txt", "my file", "k=v", "a+b%20", "x#####y", "ü.txt"]
    names += [f"f{i}" for i in range(9)]
    listed_files = [*names, "huge.log", "empty", "digits", "twin1", "twin2"]
    owners = ["red", "Red", "", None, "a/b=c", "7"]
    lines = [
        (name, 50 * i, random_text(9))
        for name in names
        for i in range(rng.randint(1, 4))
    ]
    lines += [("huge.log", 2**32 + 97 * i, random_text(9)) for i in range(-60, 60)]
    lines += [("huge.log", -5, "ul ul ul"), ("huge.log", 0, None), ("huge.log", 1, "")]
    lines += [
        ("digits", 0, "1 2 3"),
        ("twin1", 0, "twin glo"),
        ("twin2", 0, "twin glo"),
    ]
    lines += [("f0", 999, "q" * 70 + "z")]
    # These push the document frequency of "ul" above the listed file count, so its weight is zero.
    lines += [(f"unlisted{i}", 0, "ul") for i in range(9)]
    rng.shuffle(lines)

    queries = [
        None,
        "",
        "2018",
        "ul",
        "ul ul",
        "glo ul",
        '"ul glo ul"',
        "twin",
        "nowhere",
    ]
    queries += ["glo ul"]
    queries += [
        "+glo -wen",
        "+glo -glo",
        "-ul",
        "+glo-brathel\tjor",
        "+nowhere glo",
        "a+b -",
    ]
    queries += [
        "stu* stub",
        "s* st* glo",
        "2018* glo",
        "nowhere*",
        "Dorévi brathel THE ré jor",
    ]
    typos = [
        "stux",
        "gl",
        "ab",
        "a𠀃b",
        "lgo",
        "ré e",
        "q" * 70,
        "q" * 35 + "y" + "q" * 34 + "z",
    ]
    logged_queries = [*queries, *typos, *(random_text(4) for _ in range(40))]
    search_log = [
        (
            i,
            rng.choice([7, 7, 1, 2, None]),
            timestamp_at(rng.randrange(-12, 12) * 30),
            timestamp_at(rng.random()),
            text,
        )
        for i, text in enumerate(logged_queries)
    ]
    changes = [
        (
            i,
            rng.choice([*names[:6], "new", "NEW"]),
            action,
            timestamp_at(i % 3),
            timestamp_at(rng.random()),
            random_text(12),
        )
        for i, action in enumerate(
            rng.choices(["put", "put", "remove", "touch", "PUT"], k=30)
        )
    ]
    changes += [(90, "blank", "put", timestamp_at(0), timestamp_at(0), None)]
    changes += [(91, "never", "remove", timestamp_at(0), timestamp_at(0), None)]
    changes += [
        (92, "huge.log", "put", timestamp_at(0), timestamp_at(0), "glo ul\ntwin")
    ]

    malformed = [None, "", " \t", "#####", "x#####a", "x#####\t1", "#####a\t1"]
    malformed += ["x###a\t1", "x#####a 1"]
    malformed += [
        f"x#####a\t{value}"
        for value in ("NaN", "1,5", "1e999", "1d", "0x1p3", " 1", "٣")
    ]
    edge_cases = [
        " UL#####A.txt\t1.0E-4 ",
        "ul######b\t.5",
        "ul#####a\tb\t-2.",
        "ul#####zero\t0",
    ]
    edge_cases += ["ul#####x#####y\t+3", "dorévi#####line break\t1\x01"]
    archived_files = ["old", "OLD", "f1"]
    well_formed = [
        f"{rng.choice(_WORDS)}#####{rng.choice(archived_files)}\t{i}.5"
        for i in range(60)
    ]
    records = [
        (rng.choice(["part-0", "Part 1", "p=2"]), 300 * i, record)
        for i, record in enumerate(malformed + edge_cases + well_formed)
    ]
    records.append(("only-blank", 0, None))

    judgments = [
        (
            query_id,
            rng.choice(listed_files),
            rng.choice([None, 0, 1, 2, 3]),
            query_id % 2 == 1,
        )
        for query_id in rng.choices([0, 3, 5, 6, 8, 20, 404], k=150)
    ]
    return {
        "corpus_files": [
            (n, rng.choice(owners), timestamp_at(rng.choice([-1, 0, 90_000])))
            for n in listed_files
        ],
        "corpus_lines": lines,
        "documents": [(1, None), (2, ""), *((i, random_text(9)) for i in range(3, 30))],
        "drop_files": [
            ("bom.txt", timestamp_at(0), b"\xef\xbb\xbful\r\nglo\rbrathel\n\n"),
            ("k=v+%20 .txt", timestamp_at(1), b"caf\xe9 ul\xf0\x9f\x8cglo\xed\xa0\x80"),
            ("ü[1]*.txt", timestamp_at(2), "Dorévi".encode()),
            ("_k=v", timestamp_at(3), b"hidden"),
            (".dot", timestamp_at(3), b"hidden"),
            ("day=1/inner.txt", timestamp_at(4), b"nested"),
            ("empty", timestamp_at(9), b""),
            ("notes.gz", timestamp_at(5), b"plain ul"),
            ("b._COPYING_", timestamp_at(6), b"whole brathel"),
            ("old/bom.txt", timestamp_at(7), b"ul again"),
            ("old/_hidden", timestamp_at(7), b"hidden"),
        ],
        "file_changes": changes + changes[:4],
        "file_subjects": [
            (n, rng.choice(["x", "X", None]), n < "f") for n in listed_files * 2
        ],
        "index_records": records,
        "judgments": judgments,
        "saved_queries": list(enumerate(queries)),
        "search_log": search_log + search_log[20:30],
        "tf_records": records,
    }
