"""A small plant dataset dense with edge cases. All data, including malformed text, is synthetic.

Readings are skewed (one modem sends a third of them), arrival times are out of offset order, IDs
contain delimiters and characters that sort differently in UTF-8 and UTF-16, and node numbers are
unrelated to the topology.
"""

from datetime import datetime, timedelta
from random import Random

from tests.samples import RED, START, as_line, make_device, add_row_numbers, make_record

_HOUSES = [f"H{n}" for n in range(45)] + ["H" * 31, "häus"]
_EDGE_CASE_IDS = ["a|b", "x_y", " 7", "07", "'; --", "～", "\U0001f50c"]
_DEVICE_TYPES = [
    "tap",
    "tap",
    "amplifier",
    "amplifier",
    "optical_node",
    "TAP",
    " tap",
    "",
    None,
    "t" * 40,
]
_SNRS = [
    "20.5",
    "28",
    "31.99",
    "31.999999999",
    "32",
    " 33.5 ",
    "3.6e1",
    "41.25",
    "+40.",
]
_INVALID_NUMBERS = [
    "",
    None,
    "NaN",
    "Infinity",
    "1e39",
    "3,5",
    "35dB",
    "30f",
    "0x1p3",
    ".",
]
_INVALID_TIMESTAMPS = [
    "",
    None,
    "30-FEB-24 10:00:00",
    "04-MAR-24 24:00:00",
    "2024-03-04 10:00:00",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows for every table in a data folder, keyed by table name."""
    rng = Random(seed)
    devices = _generate_devices(rng)
    device_ids = [row[0] for row in devices]
    return {
        "topology_rows": add_row_numbers(devices),
        "topology_updates": add_row_numbers(_generate_device_updates(rng, device_ids)),
        "modem_polls": add_row_numbers(_generate_polls(rng)),
        "telemetry_messages": _generate_messages(rng),
        "port_packets": _generate_packets(rng),
        "flag_writes": _generate_flag_writes(rng, device_ids),
        "device_requests": add_row_numbers(
            (START, device_id) for device_id in _generate_requested_ids(rng, device_ids)
        ),
        "bank_lines": add_row_numbers((_generate_bank_line(rng),) for _ in range(200)),
        "topic_records": add_row_numbers(_generate_topic_records(rng)),
    }


def _generate_device(
    rng: Random, device_id: str | None, upstream_id: str | None
) -> tuple:
    coordinates = (f"{40 + rng.random() / 150:.6f}", f"{-100 + rng.random() / 150:.6f}")
    if rng.random() < 0.2:
        coordinates = rng.choice(
            [("0", "0"), ("", None), ("-100", "40"), ("n/a", " 1.5 ")]
        )
    return make_device(
        device_id,
        upstream_id,
        rng.choice(_HOUSES[5:]) if rng.random() < 0.5 else rng.choice(["", None]),
        device_type=rng.choice(_DEVICE_TYPES),
        gnis_id=rng.choice(["G1", 'a "b", c', "two\nlines", "", None]),
        latitude=coordinates[0],
        longitude=coordinates[1],
        node_number=rng.choice(["9N1", "9N2", "9n3", "", None]),
    )


def _generate_devices(rng: Random) -> list[tuple]:
    links = {
        "root": None,
        "bare": "",
        "cut": "missing",
        "own": "own",
        "p": "q",
        "q": "p",
    }
    links |= {f"ring{n}": f"ring{(n + 1) % 4}" for n in range(4)}
    for device_id in [*_EDGE_CASE_IDS, *map(str, range(90))]:
        links[device_id] = rng.choice(list(links)[-25:])
    links |= {f"line{n}": f"line{n - 1}" if n else "root" for n in range(30)}
    rows = [_generate_device(rng, *link) for link in links.items()]
    rows += rng.sample(rows, 8)
    for device_id in ["", None, "", None, *map(str, rng.sample(range(90), 12))]:
        rows.append(_generate_device(rng, device_id, rng.choice(list(links))))
    rng.shuffle(rows)
    return rows


def _generate_device_updates(rng: Random, device_ids: list[str]) -> list[tuple]:
    updated_ids = [
        *rng.choices(device_ids, k=20),
        "missing",
        "new",
        "new",
        "stranger",
        "",
        None,
    ]
    return [
        _generate_device(rng, device_id, rng.choice(device_ids))
        for device_id in updated_ids
    ]


def _generate_record(rng: Random, poll_time: datetime) -> tuple:
    modem_number = 5 if rng.random() < 1 / 3 else rng.randrange(90)
    formatted_time = poll_time.strftime("%d-%b-%y %H:%M:%S")
    fields = {
        "modem": f"M{modem_number}",
        "house": _HOUSES[modem_number % len(_HOUSES)],
        "snr": rng.choice(_SNRS),
        "acct_nbr": rng.choice([f"A{modem_number}", f"A{modem_number // 2}", ""]),
        "node": rng.choice(["N1", "N1", "N2", "N3", "N.", ""]),
        "poll_time": rng.choice(
            [formatted_time, formatted_time.upper(), formatted_time.lower()]
        ),
        "model_name": rng.choice(["X1", "X2", "Ü3", ""]),
        "cm_icfr": rng.choice(["0.5", "3.99", "4", "9.25"]),
        "ripples": rng.choice(["0", "2", "+2", "3"]),
        "pre_eq_tap_9": rng.choice(["-10", "-10.01", "-2"]),
        "pre_eq_tap_10": rng.choice(["-15", "-15.01", "-3"]),
    }
    edge_cases = {
        "modem": ["", None, f"m{modem_number}"],
        "house": ["", None, " H7", "0H8", rng.choice(_HOUSES), rng.choice(_HOUSES)],
        "snr": _INVALID_NUMBERS,
        "pre_eq_tap_10": _INVALID_NUMBERS,
        "ripples": ["1.0", " 1", "2147483648", "-"],
        "poll_time": [*_INVALID_TIMESTAMPS, "01-JAN-00 00:00:07"],
        "service_tier": ["a|b", "two\nlines", '"x", y'],
    }
    fields |= {
        name: rng.choice(values)
        for name, values in edge_cases.items()
        if rng.random() < 0.04
    }
    return make_record(**fields)


def _generate_polls(rng: Random) -> list[tuple]:
    poll_times = [START - timedelta(hours=2 * rng.randrange(120)) for _ in range(1200)]
    records = [_generate_record(rng, poll_time) for poll_time in poll_times]
    inactive_modem_records = [
        make_record(f"gone{n}", _HOUSES[5 + n % 20], RED) for n in range(70)
    ]
    return records + rng.sample(records, 30) + inactive_modem_records


def _generate_line(rng: Random, received_at: datetime) -> str | None:
    delay = timedelta(seconds=rng.choice([-60, 0, 0, 30, 600, 601, 90_000]))
    line = as_line(_generate_record(rng, received_at - delay))
    if rng.random() < 0.06:
        edge_cases = [
            None,
            "",
            line[:20],
            line[:-1],
            f"{line}|x|y",
            f"{line}\r",
            f"|{line}",
        ]
        return rng.choice(edge_cases)
    return line


def _generate_messages(rng: Random) -> list[tuple]:
    rows = []
    for offset, second in enumerate(sorted(rng.choices(range(0, 1500, 5), k=700))):
        received_at = START + timedelta(
            seconds=second + rng.choice([0, 0, 0, 0.000001, -15, 10])
        )
        rows.append((3 * offset - 50, received_at, _generate_line(rng, received_at)))
    return rows


def _generate_topic_records(rng: Random) -> list[tuple]:
    """Generate records with duplicate and missing offsets, and tied and out-of-order timestamps.

    Only a few modems are still reporting at the end.
    """
    rows = []
    for minute in [*rng.choices(range(26, 30), k=400), *[50] * 15]:
        received_at = START + timedelta(minutes=minute)
        partition = rng.choice([0, 0, 1, 2000])
        topic = rng.choice(["", "a", "B"])
        offset = 2**32 - 50 + rng.randrange(100)
        rows.append(
            (topic, partition, offset, received_at, _generate_line(rng, received_at))
        )
    rng.shuffle(rows)
    return rows


def _generate_packets(rng: Random) -> list[tuple]:
    rows = []
    for packet_id in range(40):
        lines = [_generate_line(rng, START) or "" for _ in range(rng.randrange(5))]
        suffix = rng.choice([b"", b"", b"\n", b"\r\r\n", b"\xff", b"\xed\xa0\x80"])
        rows.append(
            (packet_id, START, rng.choice(["\n", "\r\n"]).join(lines).encode() + suffix)
        )
    return rows + rng.sample(rows, 10)


def _generate_flag_writes(rng: Random, device_ids: list[str]) -> list[tuple]:
    keys = [
        *device_ids,
        *[f"{device_id}_in_line" for device_id in device_ids[:9]] * 9,
        "stranger",
        "stranger_",
        "_tap",
    ]
    writes = add_row_numbers(
        (key, rng.choice([1.0, 1.0, 0.0, 0.0, 0.5, None]), rng.choice([0, 1, 2, None]))
        for key in [*rng.choices(keys, k=400), *keys[-3:]]
    )
    return writes + rng.sample(writes, 20)


def _generate_requested_ids(rng: Random, device_ids: list[str]) -> list[str | None]:
    special_ids = [
        "root",
        "root",
        "own",
        "ring2",
        "line29",
        "missing",
        "stranger",
        " root",
        "",
        None,
    ]
    return [*rng.choices(device_ids, k=25), *_EDGE_CASE_IDS, *special_ids]


def _generate_bank_line(rng: Random) -> str | None:
    age = rng.choice([*map(str, range(27, 37)), "+29", "-1", '"30"', " 30", "29.5", ""])
    marital = rng.choice(['"single"', '"married"', "divorced", '"SINGLE"', '""'])
    balance = rng.choice(["12", "-7", '"300"', "1.5"])
    line = f'{age};"admin.";{marital};"primary";"no";{balance};"yes"'
    edge_cases = [
        None,
        "",
        '"age";"job";"marital"',
        line[:12],
        line.replace("admin.", "a;b"),
    ]
    return rng.choice(edge_cases) if rng.random() < 0.15 else line
