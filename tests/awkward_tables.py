"""Small input tables with a high proportion of edge cases.

All data is synthetic, including the deliberately malformed JSON and CSV. Values are sampled from short lists
to produce key collisions, frequent ties and many rows exactly on the boundaries that the queries use.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from duskline.schemas import CSV_NAMES, METRICS
from duskline.sources.tables import TABLE_SCHEMAS
from tests.rows import make_arrow_table, at

_ZONES = [
    "Fleet/North/Pilot",
    "Fleet/Northwest",
    "Fleet/North",
    '/Quai "Sud", 東区//',
    "#Fleet ",
    "😀" * 100,
    "z" * 101,
]
_NAMES = ["01", "1", "01 ", " a\\b ", "￮", "😀" * 45, "n" * 46]
_VALID_NUMBERS = [
    "0",
    "1.005",
    "-0.05",
    " 2.5 ",
    "+.5",
    "5.",
    "1e0",
    "0.0000015",
    "9.9999995",
    "999.95",
    "2147483647.5",
]
_INVALID_NUMBERS = [
    None,
    "",
    "NaN",
    "Infinity",
    "1e999",
    "231,4",
    "12d",
    "0x1p3",
    "1\n",
    "\t1",
    "１",
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "2016-02-30 00:00:00",
    "2016-01-14 24:00:00",
    "2016-1-14 12:00:00",
    "2016-01-14T12:00:00",
]
_MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    "null",
    "{}",
    "[1]",
    "[null]",
    "[{}] x",
    "[{}][{}]",
    "[],[]",
    "[{'id':1}]",
]
_MALFORMED_BODIES += [
    '[{"id":1,"deviceId":1,"name":"a\\u12"},{"id":2}]',
    '[{"id":1,"deviceId":1}],null] <html>',
]
_BOUNDS = [
    *(
        "2015-01-01",
        "2015-03-22",
        "2015-12-20 12:00",
        "2015-12-22",
        "2016-01-01",
        "2016-01-06",
        "2016-01-10",
    ),
    *(
        "2016-01-14 06:00",
        "2016-01-14 12:00",
        "2016-01-14 18:00",
        "2016-01-15",
        "2016-01-15 12:00",
    ),
    *("2016-01-15 18:00", "2016-01-20", "2016-03-13 02:30", "1969-12-31 23:30"),
]
_MEASURE_VALUES = {
    "temperature": [-0.1, 19.5, 19.6, 20, 21, 22, 23, 28.5, 62, 62.1],
    "running_hours": [0, 5, 6, 2**31 - 1, -(2**31)],
    "energy": [0, 0.1, 5.5, 9999999.9],
    "current_amps": [-0.01, 0, 0.19, 0.2, 0.2, 0.5, 1, 2.75, 2.75, 1234.5],
    "main_voltage": [
        0,
        206.9,
        229.8,
        229.9,
        230,
        230.1,
        230.2,
        230.3,
        231.1,
        240,
        999999.9,
    ],
    "metered_power": [0, 100, 100.1, 100.2, 100.3, 100.6, 9999.9],
    "power_factor": [
        -0.0004,
        0.0625,
        0.896,
        0.896,
        0.9,
        0.9005,
        0.95,
        0.99985,
        0.999851,
    ],
}


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    """Write every input table to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class EdgeCaseTables(Random):
    """Seeded random generator of rows for every input table."""

    def tables(self) -> dict[str, list]:
        metric_kinds = {
            "LampFailure": "alarm",
            "LowVoltage": "alarm",
            "Current": "gauge",
            "RSSI": "gauge",
        }
        return {
            "log_values": [self._log_row() for _ in range(6_000)],
            "readings": list(
                {
                    row[:3]: row for row in (self._reading() for _ in range(2_500))
                }.values()
            ),
            "devices": [self._device(row_id) for row_id in range(24)],
            "zones": self._zones(),
            "profiles": [(row_id, self._profile()) for row_id in range(40)],
            "device_listings": [
                (row_id, 1, self._time(), self._listing()) for row_id in range(40)
            ],
            "log_responses": [self._response(row_id) for row_id in range(60)],
            "segment_files": list(
                {row[1:3]: row for row in map(self._file, range(80))}.values()
            ),
            "load_requests": [self._request(row_id) for row_id in range(150)],
            "metric_catalog": list(metric_kinds.items()),
            "switching_times": [self._switching(row_id) for row_id in range(200)],
        }

    def _mostly(
        self, default: object, edge_cases: list, edge_case_rate: float = 0.1
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def _time(self) -> datetime:
        return at(self.choice(_BOUNDS)) + timedelta(
            seconds=self.choice([-1, 0, 0, 1, 3_600, 86_400])
        )

    def _value(self) -> str | None:
        return self._mostly(self.choice(_VALID_NUMBERS), _INVALID_NUMBERS)

    def _log_row(self) -> tuple:
        event_ts = self._time()
        update_ts = event_ts + timedelta(
            seconds=self.choice([-86_401, -86_400, 0, 0, 0, 60, 3_600, 86_400, 86_401])
        )
        metric = self._mostly(self.choice(METRICS), [None, "temperature", "Current "])
        value = self._value()
        if self.random() < 0.25:
            metric = self.choice(["LampFailure", "LowVoltage"])
            value = self.choice(["true", "false", "True"])
        return (
            self.randrange(2, 26),
            self._mostly(event_ts, [None]),
            self._mostly(update_ts, [None]),
            metric,
            value,
            None,
        )

    def _reading(self) -> tuple:
        zone, name = (
            self.choices(values, [3**-n for n in range(len(values))])[0]
            for values in (_ZONES, _NAMES)
        )
        measures = [
            self._mostly(self.choice(values), [None], 0.3)
            for values in _MEASURE_VALUES.values()
        ]
        name = self._mostly(name, ["", "two\nlines", "cr\r\nlf"], 0.03)
        return zone, name, self._time(), self._mostly(self._time(), [None]), *measures

    def _device(self, device_id: int) -> tuple:
        zone_id = self.choice([None, 0, 1, 17, 39, 50, 51, 52, 53, 60, 61, 99])
        category = self._mostly("streetlight", [None, "Streetlight", "meter"], 0.2)
        return (
            device_id,
            zone_id,
            self.choice([*_ZONES, *_ZONES[:2] * 4, None]),
            category,
            None,
            self.choice(_NAMES),
        )

    def _zones(self) -> list[tuple]:
        chain = [(zone_id, zone_id - 1 if zone_id else None) for zone_id in range(40)]
        cycle_with_child = [(50, 52), (51, 50), (52, 51), (53, 52)]
        orphans = [(60, 99), (61, 60)]
        self_loop = [(70, 70)]
        return [
            (*edge, self.choice(["North", None]))
            for edge in chain + cycle_with_child + orphans + self_loop
        ]

    def _body(self, records: list[dict]) -> str | None:
        partial_records = [
            {key: value for key, value in record.items() if self.random() > 0.03}
            for record in records
        ]
        text = json.dumps(
            partial_records,
            ensure_ascii=self.random() < 0.5,
            indent=self.choice([None, 1]),
        )
        return self._mostly(
            text,
            [*_MALFORMED_BODIES, text[:-1], text + "]", text[: len(text) // 2]],
            0.25,
        )

    def _profile(self) -> str | None:
        values = [
            "0",
            "0",
            "1",
            "017",
            "50",
            "52",
            "60",
            "70",
            "99",
            "9" * 30,
            "-1",
            " 1",
            "1\n",
            "",
            None,
        ]
        keys = ["geoZoneRootId", "geoZoneRootId", "geozonerootid", None]
        return self._body(
            [{"key": self.choice(keys), "value": self.choice(values)} for _ in range(3)]
        )

    def _id(self) -> object:
        return self._mostly(
            self.randrange(12), [None, "3", 3.5, 2**63, True, {"id": 3}]
        )

    def _listing(self) -> str | None:
        fields = ("geoZoneNamesPath", "categoryStrId", "idOnController", "name")
        devices = (
            dict(zip(fields, self._device(0)[2:])) for _ in range(self.randrange(8))
        )
        return self._body(
            [
                {"id": self._id(), **device, "extra": [{"name": "x"}]}
                for device in devices
            ]
        )

    def _entry(self) -> dict:
        _, event_ts, update_ts, metric, value, _ = self._log_row()
        event_ts, update_ts = (
            self._mostly(ts and str(ts), _INVALID_TIMESTAMPS)
            for ts in (event_ts, update_ts)
        )
        value = self._mostly(value, [7, 0.125, 1e-7, True, [1]], 0.3)
        return {
            "deviceId": self._id(),
            "eventTime": event_ts,
            "updateTime": update_ts,
            "name": metric,
            "value": value,
        }

    def _response(self, response_id: int) -> tuple:
        start = self._time()
        end = start + timedelta(
            seconds=self.choice([-1, 0, 3_599, 86_399, 86_400, 900_000])
        )
        requested_ids = self.choices([None, 1, 2, 3, 4], k=self.randrange(4))
        body = self._body([self._entry() for _ in range(self.randrange(60))])
        return (
            response_id,
            self._time(),
            start,
            end,
            requested_ids,
            self._mostly(200, [None, 500], 0.2),
            body,
        )

    def _line(self, columns: list[str]) -> str:
        row = {name: self._mostly(None, [self._value()], 0.4) for name in METRICS}
        row |= {
            "geoZoneNamesPath": self.choice(_ZONES),
            "name": self._mostly("01", [None, *_NAMES], 0.5),
        }
        row |= {
            name: self._mostly(str(self._time()), _INVALID_TIMESTAMPS)
            for name in ("eventTime", "updateTime")
        }
        fields = [(row.get(name) or "").replace("\n", " ") for name in columns]
        quoted = ['"' + field.replace('"', '""') + '"' for field in fields]
        line = ",".join(
            q if {",", '"'} & set(f) else self._mostly(f, [q])
            for f, q in zip(fields, quoted)
        )
        return self._mostly(
            line,
            ["", line + ",", line[:-9], '"' + line, 'a"' + line, ",".join(columns)],
            0.15,
        )

    def _file(self, file_id: int) -> tuple:
        header = list(CSV_NAMES.values())
        header_variants = [
            header[::-1],
            header[:3],
            header[1:],
            [*header, "name"],
            ["note", *header],
        ]
        columns = self._mostly(header, header_variants, 0.3)
        lines = [
            ",".join(columns),
            *(self._line(columns) for _ in range(self.randrange(40))),
        ]
        body = self.choice(["\n", "\r\n"]).join(lines + self.choice([[], [""]]))
        start = self._time()
        end = start + timedelta(hours=self.choice([-1, 0, 1, 6, 24, 240]))
        name = f"lamps-{start:%Y%m%d%H%M%S}-{end:%Y%m%d%H%M%S}.csv"
        name = self._mostly(
            name,
            [
                name + "\n",
                name.upper(),
                "x" + name,
                "lamps-20160230000000-20160301000000.csv",
            ],
        )
        return (
            file_id,
            self.choice(["01", "1", "a/b=c é%+", ""]),
            name,
            self._mostly(body, [None, ""]),
        )

    def _switching(self, row_id: int) -> tuple:
        off_ts = self._time() + timedelta(
            seconds=self.choice([-901, -900, 0, 900, 901])
        )
        on_ts = off_ts + timedelta(hours=self.choice([-1, 0, 1, 6, 6, 30]))
        return (
            row_id,
            self.choice([*_ZONES[:3], None]),
            self._mostly(off_ts, [None]),
            self._mostly(on_ts, [None]),
        )

    def _request(self, request_id: int) -> tuple:
        malformed = [
            "",
            " ",
            "2016/02/30 00:00:00",
            "2016-01-10 00:00:00",
            "2016/01/10 24:00:00",
            "2016/01/10 00:00:00\n",
        ]
        start = self._time()
        end = start + timedelta(
            seconds=self.choice([-1, 0, 1, 2, 3_600, 86_400, 86_401, 86_402, 900_000])
        )
        raw_bounds = [
            self._mostly(f"{ts:%Y/%m/%d %H:%M:%S}", [*malformed, *[None] * 6], 0.3)
            for ts in (start, end)
        ]
        return request_id, self.randrange(12), self._time(), *raw_bounds
