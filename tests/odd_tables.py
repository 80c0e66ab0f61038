"""Small synthetic input tables in which edge cases and data quality issues are deliberately frequent.

Monetary values are multiples of 0.25, so sums are exact in any order and results can be compared with tight tolerances.
"""

import math
import random

from tests.support import Record, make_delivery, make_transaction

HOT_ACCOUNT = "busy"
_ACCOUNTS = [
    None,
    "",
    " ",
    "a1 ",
    "A1",
    'né, "quoted"',
    "\U0001f600",
    "～",
    *(f"a{i}" for i in range(40)),
]
_OPERATIONS = ["op_03"] * 8 + ["op_01", "op_02", "op_04", None, "", "OP_03", "op_03 "]
_EDGE_CASE_AMOUNTS = [None, math.nan, 0.0, -1.0, -250.5, 0.25, 1e6]
_EDGE_CASE_IDS = [
    "",
    " padded ",
    'with "quotes", and a comma',
    "back\\slash",
    "two\nlines",
    "null",
    "#hash",
    "é",
]
_CUTS = (75, 85, 95)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[Record]]:
    rng = random.Random(seed)
    history = [
        _generate_transaction(rng, f"h{i}", rng.randint(40, 104)) for i in range(900)
    ]
    history += [
        {**row, "id": f"copy of {row['id']}"} for row in rng.sample(history, 60)
    ]
    history += [
        _generate_transaction(rng, "early", -3),
        make_transaction("alone", 80, "once", "also once"),
    ]
    ids = _EDGE_CASE_IDS + [f"s{i}" for i in range(150)]
    scoring = [
        _generate_transaction(rng, id, rng.randint(106, 108), strangers=0.2)
        for id in ids
    ]
    return {
        "tx_history": history,
        "tx_scoring": scoring,
        "tx_feed": _generate_feed(rng, history),
        "score_template": [{"id": id, "target": None} for id in ids],
        "score_files": _generate_score_files(rng, ids),
        "learner_scores": _generate_learner_scores(rng, history),
        "staged_scores": _generate_staged_scores(rng, history),
    }


def _generate_transaction(
    rng: random.Random, id: str, period: int, strangers: float = 0.03
) -> Record:
    def sample_account() -> str | None:
        if rng.random() < strangers:
            return f"stranger{rng.randrange(60)}"
        return HOT_ACCOUNT if rng.random() < 0.33 else rng.choice(_ACCOUNTS)

    def sample_amount() -> float | None:
        return (
            rng.choice(_EDGE_CASE_AMOUNTS)
            if rng.random() < 0.2
            else rng.randint(200, 600) / 4
        )

    balance_columns = [
        f"{side}_balance_{time}"
        for side in ("origin", "destination")
        for time in ("before", "after")
    ]
    amounts = {name: sample_amount() for name in ["amount", *balance_columns]}
    label = int(rng.random() < 0.08)
    return make_transaction(
        id,
        period,
        sample_account(),
        sample_account(),
        operation=rng.choice(_OPERATIONS),
        fraud_flag=label,
        **amounts,
    )


def _with_duplicates(rng: random.Random, rows: list[Record]) -> list[Record]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(all_rows, len(all_rows))


def _generate_feed(rng: random.Random, history: list[Record]) -> list[Record]:
    """Generate out-of-order inserts and updates. An update may change any field and may target a history row."""
    new_rows = [
        _generate_transaction(rng, f"f{i}", rng.randint(106, 135), strangers=0.1)
        for i in range(250)
    ]
    versions = []
    for version in (
        new_rows + rng.sample(history, 80) + [{**history[-1], "operation": "op_01"}]
    ):
        for _ in range(rng.randint(1, 3)):
            random_row = _generate_transaction(
                rng, version["id"], version["period"] + 1
            )
            updates = {
                name: random_row[name] for name in rng.sample(list(random_row), 2)
            }
            version = {**version, **updates, "fraud_flag": rng.choice([None, 0, 0, 1])}
            versions.append(version)
    return _with_duplicates(
        rng, [make_delivery(i - 5, version) for i, version in enumerate(versions)]
    )


def _generate_score(rng: random.Random, label: int) -> float:
    score = min(rng.random() * 0.8 + 0.4 * label * rng.random(), 1.0)
    return rng.choice([score, score, round(score, 1), round(score) * 1.0])


def _generate_score_files(rng: random.Random, ids: list[str]) -> list[Record]:
    def generate_valid_rows() -> list[tuple[str | None, float | None]]:
        return [(id, _generate_score(rng, 0)) for id in ids]

    files = {
        "a sound": generate_valid_rows(),
        "b sound": generate_valid_rows(),
        "c cut off": generate_valid_rows()[:100] + generate_valid_rows()[:58],
        "d strangers": generate_valid_rows()[4:]
        + [(None, 0.5), (None, 0.5), ("S1", 0.1), ("nobody", 0.9)],
        "e out of range": generate_valid_rows()[5:]
        + list(zip(ids, [None, math.nan, -0.1, 1.5, 1.0], strict=False)),
        "f nothing usable": [(None, None), ("s1", math.nan), ("s1", None), ("s1", 0.0)],
    }
    return [
        {"file_name": name, "id": id, "target": target}
        for name, rows in files.items()
        for id, target in rows
    ]


def _generate_learner_scores(rng: random.Random, history: list[Record]) -> list[Record]:
    scores = [
        {
            "id": row["id"],
            "cut": cut,
            "p_a": _generate_score(rng, row["fraud_flag"]),
            "p_b": _generate_score(rng, row["fraud_flag"]),
        }
        for cut in (*_CUTS, 60)
        for row in [*rng.sample(history, 850), {"id": "unknown", "fraud_flag": 1}]
    ]
    return _with_duplicates(rng, scores)


def _generate_staged_scores(rng: random.Random, history: list[Record]) -> list[Record]:
    def generate_stage_scores(label: int) -> list[float | None]:
        return [
            _generate_score(rng, label) if rng.random() < 0.95 else None
            for _ in range(rng.choice([0, 5, 24, 24, 24]))
        ]

    scores = [
        {
            "id": row["id"],
            "cut": cut,
            "learner": learner,
            "scores": generate_stage_scores(row["fraud_flag"]),
        }
        for cut in _CUTS
        for learner in ("ab" if cut != 95 else "a")
        for row in [*rng.sample(history, 150), {"id": "unknown", "fraud_flag": 1}]
    ]
    return _with_duplicates(
        rng, [*scores, {"id": "h1", "cut": 95, "learner": "b", "scores": []}]
    )
