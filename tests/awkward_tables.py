"""Generate small edge-case versions of all input tables, each skewed so one key holds about a third of the rows.

All listings, addresses and files are synthetic, and many are deliberately malformed.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quadra.schema import MEASURES, NUMERIC_FIELDS, ROOM_MEASURES

GEO_TYPE = pa.struct({"lat": pa.float64(), "lon": pa.float64()})
LISTING_ARROW_SCHEMA = pa.schema(
    {
        "anuncio_id": pa.int64(),
        "coletado_em": pa.timestamp("us"),
        **dict.fromkeys(["finalidade", "bairro", *NUMERIC_FIELDS], pa.string()),
        "endereco": pa.struct(
            {"rua": pa.string(), "numero": pa.int64(), "geo": GEO_TYPE}
        ),
        "tags": pa.list_(pa.string()),
        "descricao": pa.string(),
    }
)

EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "Setor 10",
    "Setor 2",
    "centro",
    "Centro ",
    'Vila, "A"',
    "#1\r\n2",
    "x" * 3000,
]
EDGE_CASE_NAMES += [
    "\N{HOUSE BUILDING}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER V}ila",
    "Água",
    "A\N{COMBINING ACUTE ACCENT}gua",
]
EDGE_CASE_OFFERS = [
    None,
    "",
    "\N{EM SPACE}",
    "\tVENDA\N{NO-BREAK SPACE}",
    "Vénda",
    "LOCAÇÃO",
    "a/b=c%",
    "..",
    "12",
    "v" * 400,
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "NaN",
    "inf",
    "1e999",
    "350d",
    "0x1p9",
    "72,5",
    "-0",
    "0",
    "-3",
    " 64.\n",
    ".5",
    "+4e1",
    "1e",
]
EDGE_CASE_YEARS = [None, "23", "9999", "1677", "2262", "1e12", "-2024", "2024.9", "s/d"]
EDGE_CASE_MONTHS = [None, "0", "13", "-1", "0.5", "12.9", "4", "5", "9", "10", "1e30"]
EDGE_CASE_DATES = [
    None,
    "",
    "2023-02-29",
    "0000-01-01",
    "2024-1-1",
    " 2024-01-01",
    "2024-01-01 10:00:00",
    'a,"b"\r\nc',
    "#x",
]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]

MALFORMED_JSON = [
    "",
    " \n",
    "null",
    "7",
    '"text"',
    "[1]",
    "[[]]",
    '[{"preco": 1}, null]',
    '[{"preco": 1},]',
    '[{"preco": 1}',
    '[{"preco": 1}] trailing',
    '[{"preco": 1}]]',
    '[{"preco": 1}],[0]',
    '{"preco": 1},{"preco": 2}',
    '{"preco": 1}\n{"preco": 2}',
    '{"preco": 1}],[{"preco": 2}',
    "{'preco': 1}",
    '{"preco": NaN}',
    '{"preco": 01}',
    '{"bairro": "a\tb"}',
    '[{"tags": [1 2], "preco": 1}]',
    '[{"tags": [NaN], "preco": 1}]',
    '[{"unread": "a\\q", "preco": 1}]',
    '[{"preco": 1}, ""]',
    '[{"preco": 1}],[{"end of body": 1}]]',
    '\N{ZERO WIDTH NO-BREAK SPACE}[{"preco": 1}]',
    "<html></html>",
]
EDGE_CASE_JSON = [
    "[]",
    "{}",
    " [ {} , {} ] \r\n",
    '{"preco": 1, "preco": 2e5, "area_m2": "1e1", "bairro": 12, "finalidade": true, "Ano": 2020, "date": "x"}',
    '{"preco": {"valor": 1}, "area_m2": [1], "bairro": null, "finalidade": "Venda", "ano": 2020, "mes": true}',
    '{"preco": 1e999, "area_m2": -0, "bairro": {}, "ano": null, "mes": null, "tags": ["a", null, "a"]}',
    '{"preco": null, "area_m2": null, "ano": 2021, "bairro": "\\u0041", "finalidade": "venda", "tags": "a"}',
    '{"preco": 1, "area_m2": 1, "date": null, "bairro": "", "endereco": "rua", "anuncio_id": "12"}',
    '{"a.b": 1, "a": {"b": "x", "": {"c": {"d": {"e": [{"f": 1}], "g": {}}}}}, "A": null}',
    '[{"endereco": {"geo": [1, {"lat": 2}]}, "tags": {"a": [1]}, "preco": 3}, {"preco": 4, "preco": null}]',
    '[{"bairro": "{}", "finalidade": "[Venda]"}, {"bairro": ["A"], "finalidade": {"a": 1, "a": 2}, "ano": 2020}]',
    '{"endereco": {"geo": {"lat": 1.5, "lat": 2.5}}, "date": {"a": {"b": 1, "b": 2}, "c": 3}, "mes": 2}',
    '{"tags": ["a"], "tags": 3, "endereco": {"geo": {"lat": 1.5}}, "endereco": 5}',
]
EDGE_CASE_CSV = [
    "",
    "\N{ZERO WIDTH NO-BREAK SPACE}\r\n\n",
    "date,id,preco_m2",
    '\n\ndate,id,preco_m2\n\n2024-01-01,+7,1e3\n \n,\n""\n2024-02-30,9223372036854775808,inf\n2024-01-01, 1,.5',
    '\N{ZERO WIDTH NO-BREAK SPACE}"date","obs",id,id,preco_m2\r\n2024-01-01,"a,""b""\r\n\r\nc",1,2,"3"\r\n',
    'date,bairro,preco,area_m2,obs\nbad,B,1,0,5" tall\n,A,4,2,"x"y\n2024-01-01,"",4,2,\n2024-01-01,B,4,2,,\n',
    "unidade,ID,date,preco_m2,preco,area_m2\nu,2,2024-01-01,,4,2\nv,1,2024-01-01,5,4,2\nu,2,2024-02-01,6\n",
    "ID,id,date,preco,area_m2\n1,,2024-01-01,4,2\n",
    "Date,id,preco_m2\nbad,1,2\n",
    "Date,id,preco_m2\nbad,1,2,3\n",
    "date,zona,preco_m2\n2024-01-01,1,2\n",
    "date,zona\nbad,1\n",
    "date,id,preco\n2024-01-01,1,2\n",
    'date,id,preco_m2,obs\n2024-01-01,1,2,"never closed\n2024-02-01,1,2,x\n',
    'date,id,preco_m2,obs\n2024-01-01,1,2,"' + 'long ""text"",\n' * 5000 + '"\n',
]


def write_edge_case_tables(output_dir: Path) -> None:
    gen = _EdgeCaseGenerator(random.Random(7))
    tables = {
        "listings": gen.with_copies([gen.listing() for _ in range(900)]),
        "dated_listings": gen.with_copies([gen.dated_listing() for _ in range(400)]),
        "listing_files": _make_file_rows(
            [*MALFORMED_JSON, *EDGE_CASE_JSON, *map(gen.json_body, (1, 3, 20, 150))],
            "json",
        ),
        "panel_files": _make_file_rows([*EDGE_CASE_CSV, gen.csv_body(300)], "csv"),
        "price_panel": gen.price_panel(),
        "panel_updates": gen.with_copies(
            [gen.update(update_no) for update_no in range(-5, 300)]
        ),
        "unit_panel": [gen.unit_row(i * 1_000_003 - 50_000_000) for i in range(1200)],
        "holdout_scores": gen.holdout_scores(),
        "training_runs": _make_training_runs(),
    }
    for name, rows in tables.items():
        gen.random.shuffle(rows)
        schema = LISTING_ARROW_SCHEMA if name == "listings" else None
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )


class _EdgeCaseGenerator:
    def __init__(self, rng: random.Random):
        self.random = rng

    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.15):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.sample(rows, 20) + rows[:1] * (len(rows) // 3)

    def name(self) -> str | None:
        return self.mostly(
            "Centro",
            [*EDGE_CASE_NAMES, *[None] * 8, *[f"Vila {n}" for n in range(30)]],
            0.65,
        )

    def offer(self) -> str | None:
        return self.mostly(
            self.random.choice(["Venda", "Venda", " aluguel\r\n"]), EDGE_CASE_OFFERS
        )

    def listing(self) -> dict:
        randint = self.random.randint
        address = {
            "rua": "Rua Um",
            "numero": 1,
            "geo": self.mostly({"lat": -25.4, "lon": math.nan}, [None]),
        }
        collected_at = datetime(2024, 7, 1) + timedelta(hours=randint(-3000, 1500))
        return {
            "anuncio_id": self.mostly(randint(1, 500), [None, 0, 0, 0], 0.3),
            "coletado_em": self.mostly(collected_at, [None, datetime(2024, 7, 1)]),
            "finalidade": self.offer(),
            "bairro": self.name(),
            "preco": self.mostly(str(randint(200, 900) * 1000), EDGE_CASE_NUMBERS),
            "area_m2": self.mostly(str(randint(40, 120)), EDGE_CASE_NUMBERS),
            **{
                name: self.mostly(str(randint(0, 4)), EDGE_CASE_NUMBERS)
                for name in ROOM_MEASURES
            },
            "ano": self.mostly("2024", [*EDGE_CASE_YEARS, *["2023"] * 9], 0.3),
            "mes": self.mostly("3", [*EDGE_CASE_MONTHS, *map(str, range(1, 13))], 0.6),
            "endereco": self.mostly(address, [None]),
            "tags": self.mostly(["a", None, "a"], [None, []], 0.5),
            "descricao": self.mostly("Sala ampla", [None, "", "texto " * 6000], 0.02),
        }

    def dated_listing(self) -> dict:
        return {
            "id": self.random.randint(1, 99),
            "date": self.mostly(
                f"2024-0{self.random.randint(1, 3)}-01", EDGE_CASE_DATES, 0.3
            ),
            "finalidade": self.offer(),
            "bairro": self.name(),
            "preco": self.mostly(
                self.random.uniform(2e5, 9e5), [*NON_FINITE_VALUES, -1.0]
            ),
            "area_m2": self.mostly(
                self.random.uniform(40, 120), [*NON_FINITE_VALUES, 0.0, 1e-320]
            ),
            "quartos": self.mostly(2, [None, 3]),
            "banheiros": self.mostly(1, [None, 2]),
        }

    def json_body(self, size: int) -> str:
        listings = [
            {**self.listing(), "endereco": {"geo": {"lat": -25.4}}} for _ in range(size)
        ]
        return json.dumps(
            listings, default=str, indent=size % 2 or None, ensure_ascii=size > 10
        )

    def csv_body(self, size: int) -> str:
        units = [
            self.mostly("hot", ["", *map(str, range(150))], 0.65) for _ in range(size)
        ]
        return "unidade,date,preco,area_m2\n" + "".join(
            f"{unit},2024-01-01,9,2\n" for unit in units
        )

    def panel_row(self, series_id: int, day: date) -> dict:
        base_price = (
            3000 * 1.25 ** (series_id % 7) * 1.00005 ** (day - date(2020, 1, 1)).days
        )
        values = [
            base_price * self.random.uniform(0.97, 1.03),
            self.random.uniform(1, 4),
            self.random.uniform(0, 2),
        ]
        values += [1.0, self.mostly(2.0, [3.0], 0.03)]
        measures = {
            name: self.mostly(value, NON_FINITE_VALUES, 0.008)
            for name, value in zip(MEASURES, values)
        }
        measures["preco_m2"] = self.mostly(measures["preco_m2"], [-1.0, -500.0], 0.01)
        return {"date": day, "id": series_id, **measures}

    def price_panel(self) -> list[dict]:
        keys = [
            (-1, date(2020, 1, 1) + timedelta(days=3 * step)) for step in range(450)
        ]
        keys += [
            (series_id, _month_from_index(n))
            for series_id in range(20)
            for n in range(48)
            if self.random.random() < 0.9
        ]
        keys += [
            (50, _month_from_index(47)),
            (51, _month_from_index(1)),
            (51, _month_from_index(40)),
            (2**62, date(1700, 1, 31)),
            (2**62, _month_from_index(2)),
        ]
        keys += [(52, _month_from_index(n)) for n in range(41, 48)] + [
            (53, _month_from_index(n)) for n in range(25, 48)
        ]
        outliers = {
            (-1, _month_from_index(3) - timedelta(days=1)): 40_000.0,
            (53, _month_from_index(30)): 900.0,
        }
        return [
            self.panel_row(*key)
            | ({"preco_m2": outliers[key]} if key in outliers else {})
            for key in keys
        ]

    def update(self, number: int) -> dict:
        key = self.mostly(
            (-1, _month_from_index(47)),
            [
                (s, _month_from_index(n))
                for s in (-1, 0, 1, 51, 99)
                for n in range(-1, 51)
            ],
            0.7,
        )
        return {"update_no": number, **self.panel_row(*key)}

    def unit_row(self, line_no: int) -> dict:
        neighborhood = self.name()
        area = self.random.uniform(40, 120)
        price = (
            area
            * 3000
            * 1.25 ** (len(neighborhood or "") % 5)
            * self.random.uniform(0.98, 1.02)
        )
        return {
            "linha": line_no,
            "date": self.mostly(
                self.mostly(
                    _month_from_index(5), list(map(_month_from_index, range(30))), 0.65
                ).isoformat(),
                EDGE_CASE_DATES,
                0.05,
            ),
            "unidade": self.name(),
            "bairro": neighborhood,
            "preco": self.mostly(price, [*NON_FINITE_VALUES, -9e5], 0.02),
            "area_m2": self.mostly(area, [*NON_FINITE_VALUES, 0.0], 0.02),
            "quartos": self.mostly(
                float(self.random.randint(1, 4)), NON_FINITE_VALUES, 0.01
            ),
            "vagas": 1.0,
            "andar": self.mostly(self.random.randint(0, 20), [None], 0.02),
            "mobiliado": self.mostly(True, [None, False], 0.05),
            "obs": self.mostly("ok", [None, ""], 0.05),
        }

    def holdout_scores(self) -> list[dict]:
        def make_scores(
            run_id: int, size: int, tree_std: float, linear_std: float, edge_cases: list
        ) -> list[tuple]:
            rows = []
            for _ in range(size):
                actual = self.random.uniform(3000, 9000)
                values = [
                    actual,
                    *[
                        actual * self.random.gauss(1, std)
                        for std in (tree_std, linear_std)
                    ],
                ]
                key = self.mostly(1, list(range(120)), 0.65), _month_from_index(
                    self.mostly(40, list(range(34, 46)), 0.65)
                )
                rows.append(
                    (
                        run_id,
                        *key,
                        *[self.mostly(value, edge_cases, 0.03) for value in values],
                    )
                )
            return rows

        rows = make_scores(1, 500, 0.1, 0.08, NON_FINITE_VALUES) + make_scores(
            2, 300, 0.02, 0.2, NON_FINITE_VALUES
        )
        rows += make_scores(3, 200, 0.3, 0.01, [0.0, -5.0, 1e-12])
        rows += [
            (4, series_id, _month_from_index(40), 5.0, 5.0, 5.0)
            for series_id in range(60)
        ]
        rows += [
            (5, 7, _month_from_index(n) + timedelta(days=9), 0.1, 0.2, 0.4)
            for n in (1, 2, 2, 3)
        ]
        rows += [
            (6, 1, _month_from_index(1), 8.0, 7.0, 7.5),
            (7, 1, _month_from_index(1), math.nan, 1.0, 1.0),
        ]
        rows += [(99, 1, _month_from_index(1), 2.0, 1.0, 3.0)]
        columns = ("run_id", "id", "date", "y_true", "y_pred_hgb", "y_pred_enet")
        return [dict(zip(columns, row)) for row in rows + rows[:30]]


def _make_training_runs() -> list[dict]:
    offers = [
        "Venda",
        " VENDA\N{NO-BREAK SPACE}",
        "venda",
        "Venda",
        "Aluguel",
        "aluguel",
        "aluguel",
        "Temporada",
    ]
    artifacts_dirs = [None, "saida/a//", "/", "", "saída b", "c/", "d", "e"]
    return [
        {
            "run_id": n + 1,
            "started_at": datetime(2025, 1, 9 - n // 2),
            "offer": offer,
            "artifacts_dir": artifacts_dir,
        }
        for n, (offer, artifacts_dir) in enumerate(zip(offers, artifacts_dirs))
    ]


def _make_file_rows(bodies: list[str], extension: str) -> list[dict]:
    return [
        {"file_id": n, "path": f"lote_{n}.{extension}", "body": body}
        for n, body in enumerate(bodies)
    ]


def _month_from_index(number: int) -> date:
    return date(2020 + number // 12, number % 12 + 1, 1)
