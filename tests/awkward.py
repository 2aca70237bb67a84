"""Seeded random tables with low cardinality, so that ties and data quality issues of every kind are frequent.

All names, amounts and malformed cells are synthetic.
"""

from datetime import date, datetime, timedelta
from random import Random

from lotbook.schemas import PRICE_COLUMNS, TRADE_VALUES
from tests.rows import INDEX, buy, edit, sell

ACCOUNTS = [
    "Roth IRA",
    "Roth IRA",
    "Kids' fund",
    "Счёт 1",
    "Trust, family",
    "年金口座",
    "Épargne",
    "Joint/2",
]
PRICED_SYMBOLS = [INDEX, "AAA", "BBB", "CCC", "DDD", "E.X", "FLAT", "SHORT"]
SYMBOLS = [*PRICED_SYMBOLS, "AAA", "AAA", "NOBARS"]
TYPES = ["buy", "buy", "buy", "reinvestment", "fee"]
SHARES = ["1", "2", "5", "10", "10", "0.3333", "12.505", "0", "-3", "54321.9012"]
PRICES = ["10", "10.005", "9.995", "11.25", "12.5", "20.0049", "0", "-1"]
BAD_CELLS = [
    "#REF!",
    "2/30/2020",
    "15 sh",
    "1e3",
    "99999999.99995",
    'a "note",\nof two lines and some length',
]
DAY_FORMATS = ["%m/%d/%Y", "%-m/%-d/%y", "%Y-%m-%d", "%Y-%m-%d 09:30:00", "%b %-d, %Y"]


class _EdgeCaseGenerator(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        start_dates = [
            date(2018, 12, 28),
            date(2020, 2, 20),
            date(2020, 6, 15),
            date(2021, 2, 20),
            date(2021, 12, 15),
        ]
        self.days = [
            start + timedelta(offset)
            for start in start_dates
            for offset in range(0, 36, 3)
        ]

    def spoiled(self, row: dict, rate: float = 0.02) -> dict:
        """Return a copy of the row with random nulls, blank strings, and case or whitespace variations."""

        def corrupt_value(name: str, value: object) -> object:
            if (
                name in ("transaction_type", "account", "symbol")
                and value
                and self.random() < 8 * rate
            ):
                return self.choice(
                    [value.upper(), value.lower(), f" {value}", f"{value}  "] * 3
                    + ["", " "]
                )
            return None if self.random() < rate else value

        return {name: corrupt_value(name, value) for name, value in row.items()}

    def repeated(self, rows: list[dict]) -> list[dict]:
        """Return the rows plus 10% duplicates, in random order."""
        with_duplicates = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(with_duplicates, len(with_duplicates))

    def moment(self) -> datetime:
        return datetime(2022, 1, 3) + timedelta(minutes=self.randrange(8) * 25)

    def trades(self, lot_count: int) -> list[dict]:
        rows = []
        for _ in range(lot_count):
            lot = buy(
                *map(self.choice, (SYMBOLS, self.days, SHARES, PRICES, ACCOUNTS, TYPES))
            )
            sale_dates = [
                day for day in self.days if day >= lot["purchase_date"] - timedelta(3)
            ][:20]
            sales = [
                sell(lot, *map(self.choice, (sale_dates, SHARES, PRICES)))
                for _ in range(self.choice([0, 0, 1, 2, 5]))
            ]
            rows += map(self.spoiled, [lot, *sales])
        for account in [*ACCOUNTS, "Closed book"]:
            closed_lot = buy("GONE", self.days[13], "4", "10", account)
            rows += [closed_lot, sell(closed_lot, self.days[30], "4", "11")]
        return rows

    def bars(self) -> list[dict]:
        rows = []
        for symbol in PRICED_SYMBOLS:
            close, adj_factor = 11.0, 0.9
            for day in self.days[:8] if symbol == "SHORT" else self.days:
                close *= (
                    1
                    if symbol == "FLAT"
                    else self.choice([0.9, 0.98, 1, 1.01, 1.03, 1.1])
                )
                adj_factor *= 1 if symbol == "FLAT" else self.choice([1, 1, 1, 1.004])
                prices = [
                    round(close * ratio, 4)
                    for ratio in (
                        0.99,
                        1.02,
                        self.choice([0.97] * 9 + [1.1]),
                        1,
                        adj_factor,
                    )
                ]
                values = dict(
                    zip(PRICE_COLUMNS, prices, strict=True),
                    volume=self.choice([100, 100, 0, -1]),
                )
                for _ in range(self.choice([0] + [1] * 10 + [2, 3])):
                    overrides = self.choice(
                        [{}] * 20
                        + [{"adj_close": 0}, {"close_price": 0}, {"adj_close": 12}]
                    )
                    rows.append(
                        {"symbol": symbol, "bar_date": day, **values, **overrides}
                    )
        return rows

    def deliveries(self, symbols: list[str]) -> list[dict]:
        edge_case_prices = [
            None,
            float("nan"),
            float("inf"),
            0.0,
            1e9,
            10.00005,
            99999999.99995,
        ]
        rows = [row for row in self.bars() if row["symbol"] in symbols]
        for delivery_id, row in enumerate(rows):
            raw_symbol = self.choice(
                [row["symbol"]] * 20 + [f" {row['symbol'].lower()}", " "]
            )
            row.update(
                delivery_id=delivery_id, fetched_at=self.moment(), symbol=raw_symbol
            )
            if self.random() < 0.2:
                row[self.choice(PRICE_COLUMNS)] = self.choice(edge_case_prices)
        return self.repeated(rows)

    def balances(self) -> list[dict]:
        choices = {
            "cash_date": self.days,
            "account": [*ACCOUNTS, "Cash only"],
            "cash_amount": PRICES,
        }
        return [
            self.spoiled(
                {name: self.choice(values) for name, values in choices.items()}
            )
            for _ in range(150)
        ]

    def edits(self, trade_count: int) -> list[dict]:
        trade_ids = [1] * 20 + self.sample(range(1, trade_count + 200), 80)
        rows = []
        for edit_id, trade in enumerate(self.trades(80)):
            kind = self.choice(
                ["insert", "Insert ", "update", "update", "delete", " DELETE"]
            )
            row = edit(edit_id, self.choice(trade_ids), kind, self.moment(), trade)
            row["received_at"] += timedelta(
                seconds=self.choice([-0.5, 0, 59.9, 3600.9, 3601, 900_000])
            )
            rows.append(row)
        return self.repeated(rows)

    def as_typed(self, row: dict, date_formats: list[str]) -> dict:
        """Format a row as manually entered spreadsheet cells, some of them malformed."""

        def format_cell(name: str, value: object) -> str | None:
            if self.random() < 0.02:
                return self.choice(BAD_CELLS)
            if value is None:
                return self.choice([None, "", " "])
            if isinstance(value, date):
                return value.strftime(self.choice(date_formats))
            is_number = name.endswith(("price", "amount"))
            return self.choice([value, f"${float(value):,.5f}"]) if is_number else value

        return {name: format_cell(name, value) for name, value in row.items()}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all eight input tables."""
    generator = _EdgeCaseGenerator(seed)
    portfolio = generator.repeated(generator.trades(400))
    tab_rows = [
        {**dict.fromkeys(TRADE_VALUES), **row}
        for row in generator.repeated(generator.trades(120))
    ]
    return {
        "portfolio": portfolio,
        "cash": generator.repeated(generator.balances()),
        "prices": generator.repeated(
            [generator.spoiled(row, 0.01) for row in generator.bars()]
        ),
        "ledger_edits": generator.edits(len(portfolio)),
        "raw_portfolio": [
            {"sheet_row": row_number, **generator.as_typed(row, DAY_FORMATS)}
            for row_number, row in enumerate(tab_rows, 2)
        ],
        "raw_cash": [
            generator.as_typed(row, ["%Y-%m-%d"] * 9 + ["%m/%d/%Y"])
            for row in generator.balances()
        ],
        "price_feed": generator.deliveries(PRICED_SYMBOLS),
        "index_feed": generator.deliveries([INDEX]),
    }
