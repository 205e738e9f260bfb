"""Generate small input tables consisting mostly of edge cases. All data is synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import arrow_table, word_tokenizer_json
from tidegauge.sources.inputs import SCHEMAS

NAN, INF = float("nan"), float("inf")

FIELDS = [
    *"0 7 007 -3 +4 3.7 -2.9 6. .5 . -. +.5 -.5 -0 - + -- 5- 1-2 .. 1.2.3 1.x 1e3 1.5e3 5L 1,200 0x1F nan １２ ٣".split(),
    *"16777217 999999999 2147483647 2147483647.9 2147483648 -2147483648 -2147483648.9 -2147483649".split(),
    *[
        "",
        " ",
        "\t",
        " 5 ",
        "\t8\n",
        "\x0b9\x0c",
        "8\r",
        "1 2",
        "- 1",
        "\x005",
        "5\x1f",
        "5\xa0",
    ],
    *["9" * 400, "0" * 40 + "1"],
]
SPARSE_KEYS = [
    "a",
    "A",
    "b",
    "",
    "2",
    "10",
    "7",
    "007",
    "é",
    "e\u0301",
    "～",
    "😀",
    "t\tab",
    "new\nline",
    "ａ：b",
]
SPARSE_VALUES = [
    *"1 1 2 3 0 0.0 0.00 -0 +0 .5 3. -1.5 1e-3 1E2 0.000001 1e999 1e-999 NaN inf 1d 0x10 1_0 . e5 ١ 1:2".split(),
    *["", "1\t", "1\n"],
]
DATE_KEYS = [
    *"20230501 20230508 20230515 20230601 20230608 202305 202306 20240229 20240307 202412 20250630".split(),
    *"20230229 20231301 202313 20230100 10000101 09991231 99991231 15821010 2023051 202305011 2023-05-01".split(),
    *[None, "", "２０２３０５", " 20230501", "20230501 ", "20230501\n", "202305\n"],
]
SCORES = [0.0, -0.0, 0.1, 0.5, 0.5, 0.9, -1e308, 1e308, 5e-324, NAN, INF, -INF, None]
GROUPS = ["main", "main", "main", "Main", "main ", "", None, "small"]
LABELS = [0, 0, 0, 1, 1, 1, -1, 2, None]
TEXT_PARTS = [
    *'ab \t"\\é汉😀',
    "ab",
    "  ",
    "e\u0301",
    "\u2028",
    "\x85",
    "\ufeff",
    ".*",
    "\x01",
]

_MONTHS = [202304, 202305, 202306, 202308, 202312, 202401, 202402, 202404]
_WIDTHS = {
    "app_usage": [3],
    "device": [8, 8, 8, 2, 9],
    "": [1],
    "a/b=c %20": [2],
    "007": [2, 3],
}
_START = datetime(2024, 1, 1)


def random_sparse_text(rng: random.Random) -> str | None:
    tokens = [
        f"{rng.choice(SPARSE_KEYS)}:{rng.choice(SPARSE_VALUES)}"
        for _ in range(rng.randrange(12))
    ]
    tokens += rng.sample(
        ["", "", "word", "::", f"rare{rng.randrange(99)}:1"], rng.randrange(3)
    )
    rng.shuffle(tokens)
    return None if rng.random() < 0.05 else " ".join(tokens)


def _random_text(rng: random.Random, parts: list[str], part_limit: int) -> str:
    return "".join(rng.choices(parts, k=rng.randrange(part_limit)))


def _random_timestamp(rng: random.Random) -> datetime:
    return _START + timedelta(hours=11 * rng.randrange(6))


def _make_packed_features(rng: random.Random) -> list:
    rows = [
        (1, "p", None, 202305, "only_nulls", _START),
        (1, "p", "_x", 202306, "late_start", _START),
    ]
    for source, widths in _WIDTHS.items():
        for ds in _MONTHS:
            for _ in range(0 if (source, ds) == ("app_usage", 202402) else 14):
                values = [
                    rng.choice(FIELDS + list("123456") * 8)
                    for _ in range(rng.choice(widths))
                ]
                features = None if rng.random() < 0.05 else "_".join(values)
                next_month = datetime(ds // 100 + ds % 100 // 12, ds % 100 % 12 + 1, 1)
                loaded_at = next_month + timedelta(
                    hours=rng.choice([-30, 48, 48, 119.99, 120, 2000])
                )
                rows.append(
                    (
                        rng.choice([None, 1, 1, 1, 2, 3, 4, 5, 2**40]),
                        None,
                        features,
                        ds,
                        source,
                        loaded_at,
                    )
                )
    return rows + rows[::9]


def _make_bin_edges() -> list:
    edge_lists = [[1.0, 3.0, 5.0], [2.0, 2.0, 16777218.0], [], None, [-0.0]]
    rows = [
        (
            f"num{position}",
            edge_lists[(position + offset) % len(edge_lists)],
            ds,
            source,
        )
        for ds in (202305, 202401)
        for offset, source in enumerate(["app_usage", "", "device", "retired"])
        for position in range(6)
    ]
    invalid_name_rows = [
        (name, [1.0], 202305, "007")
        for name in ("num01", "NUM0", "num99999999999", "other")
    ]
    return [
        *rows,
        *invalid_name_rows,
        ("score", [0.0, 0.1, 0.55], 202305, "model_scores"),
    ]


def _make_monitor_runs() -> list:
    requests = [
        (202305, "app_usage", None, None),
        (202305, "app_usage", "20230615", 2),
        (202305, "app_usage", "202313", 2),
        (202305, "App_Usage", None, 3),
        (202305, "device", None, None),
        (202305, "", "202306", 0),
        (202305, "only_nulls", None, None),
        (202305, "late_start", None, 4),
        (202401, "app_usage", "999910", 2**31 - 1),
        (202401, "a/b=c %20", "202402", 3),
        (202401, "a/b=c %20", "202402", -1),
        (202401, "", " 202402", 1),
        (202401, "", "202301", 3),
        (202402, "app_usage", "202403", 1),
    ]
    return [(10 * i, *request) for i, request in enumerate(requests)]


def _make_samples(rng: random.Random, count: int, months: list[int]) -> list:
    return [
        {
            "sample_id": (i - 50) * 2**33,
            "user_id": rng.choice([None, 1, 1, 2, 3, 2**40, 77]),
            "ds": rng.choice(months),
            "test_type": rng.choice(GROUPS),
            "libsvm_feature": random_sparse_text(rng),
            "label": rng.choice(LABELS),
        }
        for i in range(count)
    ]


def model_trees(rng: random.Random) -> list:
    """Generate trees with non-contiguous IDs, missing children and unreachable nodes."""
    return [
        (
            3 * tree - 4,
            node,
            rng.choice([*SPARSE_KEYS, "gone", None]),
            rng.choice([-1.5, 0.0, 5e-7, 1e-6, 1.0, 2.5]),
            rng.random() < 0.5,
            rng.choice([-0.31, -0.11, 0.1, 0.2, 0.3]),
        )
        for tree in range(7)
        for node in range(15)
        if node == 0 or rng.random() < 0.85
    ]


def _make_model_scores(rng: random.Random) -> list:
    rows = [
        (
            7 * i,
            1,
            rng.choice(DATE_KEYS[:5] * 6 + DATE_KEYS),
            rng.choice(GROUPS),
            rng.choice(LABELS),
        )
        + (
            rng.choice([rng.choice(SCORES), rng.random()]),
            rng.choice(SCORES),
            _random_timestamp(rng),
        )
        for i in range(500)
    ]
    cases = [
        ("one class", 1, 0.1),
        ("one class", 1, 0.2),
        ("one score", 0, 0.0),
        ("one score", 1, -0.0),
    ]
    cases += [("reversed", 0, 0.9), ("reversed", 1, 0.1), ("uncounted", 1, NAN)]
    rows += [
        (-1 - i, None, "20230501", *case, 0.5, _START) for i, case in enumerate(cases)
    ]
    return rows + rows[::5] + rows[3:4] * 200


def make_chat_reply(*contents) -> str:
    return json.dumps(
        {
            "choices": [
                {"message": {"role": "assistant", "content": text}} for text in contents
            ]
        }
    )


def _make_reply_log(rng: random.Random) -> list:
    bodies = [
        make_chat_reply(text)
        for text in (
            "a b\nc",
            "\t汉 😀\r",
            " \n",
            "",
            "12",
            None,
            12,
            ["x"],
            {"a": "b"},
        )
    ]
    bodies += [
        make_chat_reply(),
        make_chat_reply("first", 2),
        make_chat_reply(None, "second"),
        make_chat_reply("cut off")[:-2],
    ]
    bodies += [
        make_chat_reply("tail") + "x",
        f"[{make_chat_reply('listed')}]",
        "<html>",
        "null",
        "{}",
        "",
        None,
    ]
    rows = [
        (
            i,
            rng.randrange(70),
            rng.randint(1, 3),
            rng.choice([200, 200, 200, 500, None]),
        )
        + (rng.choice(bodies), None, _random_timestamp(rng))
        for i in range(120)
    ]
    return rows + rows[::4]


def _make_corpus_lines(rng: random.Random) -> list:
    names = [
        "a.txt",
        "a.txt",
        "B.txt",
        "007",
        "x y+z%41.txt",
        "～.txt",
        "😀.txt",
        "k=[v]*.txt",
    ]
    folders = ["train_data"] * 1100 + ["eval_data"] * 60
    return [
        (-3 * n, folder, rng.choice(names), _random_text(rng, TEXT_PARTS, 9))
        for n, folder in enumerate(folders)
    ]


def _make_token_lists(rng: random.Random) -> list:
    rows = [
        (-9, "hot", None, [1]),
        (-8, "hot", [1], None),
        (-7, "hot", [1, 2], [1]),
        (-6, "tiny", [5], [1]),
    ]
    for i in range(90):
        ids = [
            rng.choice([None, -1, *range(20)])
            for _ in range(rng.choice([0, 1, 5, 31, 32, 33, 64, 600]))
        ]
        rows.append(
            (
                i * 2**35,
                rng.choice(["hot", "hot", "Hot", ""]),
                ids,
                [rng.randrange(2) for _ in ids],
            )
        )
    return rows


def write_edge_case_tables(folder: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    prompts = [
        None,
        "",
        *(_random_text(rng, [*TEXT_PARTS, "\n", "\r"], 14) for _ in range(40)),
    ]
    pieces = [
        "",
        "a",
        "ab",
        "aba",
        "abab ",
        " ",
        "  ",
        " a",
        "e",
        "汉😀",
        ".*",
        "\\",
        '"',
    ]
    tables = {
        "packed_features": _make_packed_features(rng),
        "bin_edges": _make_bin_edges(),
        "monitor_runs": _make_monitor_runs(),
        "train_samples": _make_samples(
            rng, 160, [202305, 202306, 202307, 202401, 202402]
        ),
        "predict_samples": _make_samples(rng, 120, [202407, 202408, 202409]),
        "model_trees": model_trees(rng),
        "model_scores": _make_model_scores(rng),
        "prompt_inputs": [
            (i, rng.choice(prompts + [None] * 3), _random_timestamp(rng))
            for i in range(5, 95)
        ],
        "reply_log": _make_reply_log(rng),
        "corpus_lines": _make_corpus_lines(rng),
        "token_pieces": [(piece, 2 + 5 * i) for i, piece in enumerate(pieces)],
        "token_lists": _make_token_lists(rng),
        "tokenizer_files": [
            ("tokenizer.json", word_tokenizer_json()),
            ("notes.txt", ""),
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(arrow_table(SCHEMAS[name], rows), folder / f"{name}.parquet")
