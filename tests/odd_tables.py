"""Small input tables, made up for the tests, that are full of ties, boundaries, nulls and repeats."""

import random
from datetime import datetime, timedelta

from tests.support import DEFAULT_MEASUREMENTS, write_input_table

# Values at and near the rule thresholds, zero divisors and out-of-range readings.
BOUNDARY_VALUES = {
    "n": (0, 19, 20, 40, 50, 80, 100, 120, 140, 150, 151, -5),
    "p": (-1, 0, 5, 10, 40, 80, 120, 145, 150),
    "k": (-1, 0, 5, 10, 40, 50, 100, 180, 200, 205, 210, 900),
    "temperature": (-3, 0, 5, 10, 15, 18, 20, 25, 30, 35, 40, 45, 77),
    "humidity": (0.5, 14, 50, 70, 100, 101),
    "ph": (3.5, 5, 5.5, 6.5, 7.5, 8, 9.5, 9.9, 12),
    "rainfall": (0, 5, 10, 50, 60, 80, 150, 180, 200, 250, 300, 700),
}
CROPS = (
    "maize",
    "Maize",
    "rice",
    "lentil",
    "jute",
    "chickpea",
    "apple",
    "banana",
    "coconut",
    "açaí",
    "tea",
    "yam",
)
USERS = (
    "GUEST",
    "GUEST",
    "GUEST",
    "guest",
    "GUEST ",
    "",
    "ñandú",
    None,
    *(f"farmer {i}" for i in range(12)),
)
ACTIONS = (
    "planted_maize",
    "planted_rice",
    "planted_",
    "rejected",
    "REJECTED",
    "replanted_tea",
    "",
    None,
)
TEXTS = (
    None,
    "",
    "  ",
    " India ",
    "INDIANA",
    'a, "b"',
    "x\r\ny\nz\r",
    "back\\slash\\",
    "İzmir",
    "ΒΟΛΟΣ",
    "#🌾",
)
HEADER = "N,P,K,temperature,humidity,ph,rainfall"
LAB_FILE_CONTENTS = (
    None,
    "",
    f"{HEADER},label",
    f"\N{ZERO WIDTH NO-BREAK SPACE}{HEADER},label\r\n1,2,3,4,5,6,7,rice\r\n\r\n 1 ,,3,-4.5,5,6,7, Rice \r\n",
    f"crop, {HEADER} ,N,Label\ntea,1,2,3,4,5,6,7,8,yam\ntea,1,2,3,4,5,6,7,oops,\n1,2\n \n",
    f"{HEADER},note\n1e3,2,3,4,5,6,7,a\n1.,2,3,4,5,6,7,b\n+1,2,3,4,5,6,7,c\n٣,2,3,4,5,6,7,d\n{HEADER},note",
    f"label,{HEADER}\njute,1,2,3,4,5,6,7\njute,1,2,3,4,5,6,7\njute,1,2,3,4,5,6,7,8\njute,1,2,3,4,5,6,7\r",
    f"{HEADER}\n1,2,3,4,5,6,7",
    f"{HEADER.lower()},label\n1,2,3,4,5,6,7,rice",
    f"\n{HEADER},label\n1,2,3,4,5,6,7,rice",
)


def write_edge_case_tables(data_dir, seed=7):
    rng = random.Random(seed)

    def make_measurements(null_rate=0.05):
        values = {
            name: rng.choice(boundaries) + rng.choice((0, 0, rng.random()))
            for name, boundaries in BOUNDARY_VALUES.items()
        }
        values = DEFAULT_MEASUREMENTS if rng.random() < 0.2 else values
        return {
            name: None if rng.random() < null_rate else float(value)
            for name, value in values.items()
        }

    def make_timestamp():
        return datetime(2024, 1, 31, 23, 59, 59, 999_999) + rng.randrange(
            6
        ) * timedelta(days=40, microseconds=1)

    def make_probs():
        prob_values = rng.choice(
            ((0.0,), (0.0, 0.1, 0.5), (0.05, 0.7, 0.85), (0.0, 0.01, 0.95, 1.0))
        )
        return [
            {"crop": crop, "prob": rng.choice(prob_values)}
            for crop in rng.sample(CROPS, rng.choice((1, 3, 12)))
        ]

    def make_limits():
        bounds = {
            "max_budget": (0.0, 150.0),
            "max_labor": (1, 60),
            "irrigation": (True, False),
            "max_wait": (6, 12),
        }
        return rng.choice(
            (
                None,
                {name: rng.choice((None, *values)) for name, values in bounds.items()},
            )
        )

    def make_trial(trial_index, model):
        scores = make_probs()
        true_crop = rng.choice(
            (
                None,
                "saffron",
                *[entry["crop"] for entry in scores[:1]] * 4,
                rng.choice(CROPS),
            )
        )
        return {
            "trial_id": trial_index * 10**9,
            "model": model,
            **make_measurements(0),
            "true_crop": true_crop,
            "probs": scores,
        }

    def with_duplicates(rows):
        return rows + rows[:1] * 20 + rng.sample(rows, 10)

    samples = [
        {
            **make_measurements(),
            "label": rng.choice((*CROPS[:9], "maize", "maize", None)),
        }
        for _ in range(300)
    ]
    samples += [
        {**DEFAULT_MEASUREMENTS, "label": "saffron"},
        {"n": 3.0, "label": "tea"},
        {"label": "yam"},
    ]
    tables = {
        "soil_samples": [
            {"sample_id": 7 * i - 50, **row} for i, row in enumerate(samples)
        ],
        "sample_files": [
            {
                "file_id": i,
                "file_name": f"{i}.csv",
                "received_at": make_timestamp(),
                "content": content,
            }
            for i, content in enumerate(LAB_FILE_CONTENTS * 2)
        ],
        "sites": [{"site_id": i, **make_measurements()} for i in range(60)],
        "trial_scores": [
            make_trial(i, model)
            for i in range(60)
            for model in ("boosted", "forest", "knn", "svm")
            if rng.random() < 0.8
        ],
        "farm_requests": with_duplicates(
            [
                {
                    "request_id": i,
                    "user_id": rng.choice(USERS),
                    "requested_at": make_timestamp(),
                    **make_measurements(),
                }
                | {"limits": make_limits(), "location": rng.choice(TEXTS)}
                for i in range(150)
            ]
        ),
        "request_scores": [
            {"request_id": i, "probs": make_probs()} for i in range(10, 150)
        ],
        "interactions": with_duplicates(
            [
                {
                    "interaction_id": str(i or ""),
                    "user_id": rng.choice(USERS[:-2]),
                    "logged_at": make_timestamp(),
                    **make_measurements(),
                }
                | {
                    "recommended_crop": rng.choice((*CROPS, " rice", "")),
                    "confidence": rng.choice((None, 61.5)),
                }
                | {
                    "method": "hybrid",
                    "action": rng.choice(ACTIONS),
                    "location": rng.choice(TEXTS),
                }
                | {"crop_planted": rng.choice((None, None, "", "tea"))}
                for i in range(90)
            ]
        ),
        "crop_ratings": with_duplicates(
            [
                {
                    "user_id": user,
                    "crop": crop,
                    "rating": rating,
                    "rating_type": "explicit",
                    "rated_at": make_timestamp(),
                }
                | {"interaction_id": rng.choice((None, None, str(rng.randrange(90))))}
                for user, crop, rating in [
                    ("loner", "lupin", 4.0),
                    ("naysayer", "maize", 0.0),
                ]
                + [(f"fan {i}", "maize", 1.0 + i % 4) for i in range(7)]
                + [
                    (
                        rng.choice(USERS),
                        rng.choice(CROPS),
                        rng.choice((None, 0, 1, 3.4, 4, 5, 10)),
                    )
                    for _ in range(120)
                ]
            ]
        ),
        "expert_feedback": with_duplicates(
            [
                {
                    "logged_at": make_timestamp(),
                    "user_location": rng.choice(TEXTS),
                    "expert_reason": rng.choice(TEXTS),
                }
                | {
                    "model_recommendation": rng.choice(CROPS[:2]),
                    "expert_alternative": rng.choice((None, *CROPS[:3])),
                }
                | {"model_confidence": rng.choice((None, 0, 50, 70, 85, 95, 100, 101))}
                | {"expert_agreement": rng.choice(("Agree", "Disagree", "Uncertain"))}
                | {"input_parameters": rng.choice((None, {}, make_measurements()))}
                for _ in range(80)
            ]
        ),
        "crop_resources": [
            {
                "crop": crop,
                "seed_cost_usd": 50,
                "fertilizer_cost_usd": rng.choice((10, 100, 101)),
            }
            | {
                "labor_days": rng.choice((60, 61)),
                "irrigation_needed": rng.random() < 0.5,
            }
            | {"harvest_months": rng.choice((6, 7, 12, 13)), "market_access": "LOW"}
            for crop in CROPS[:-1]
        ],
        "crop_categories": [
            {"crop": crop, "category": "Cereal", "economic_value": "Low"}
            for crop in CROPS[:4]
        ],
        "crop_profiles": [
            dict.fromkeys(
                (
                    "economic_value",
                    "water_efficiency",
                    "market_demand",
                    "sustainability",
                ),
                "High",
            )
            | dict.fromkeys(
                ("labor_intensity", "season", "typical_yield", "market_price"), "Varies"
            )
            | {"crop": crop, "description": f"About {crop}."}
            for crop in ("maize", "rice", "açaí")
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(2):
            write_input_table(data_dir, name, rows[part::2], f"part-{part}")
    return str(data_dir)
