"""Small test tables. All hosts, lines, ratings and tags are synthetic, and the malformed records are intentional."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallymill.sources.tables import N_FEATURES, SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "array<float>": pa.list_(pa.float32()),
}

EDGE_CASE_LOG_LINES = [
    "",
    " ",
    "truncated",
    "123",
    "200 77",
    '""',
    "[]",
    '] x [01/Jul/1995 "GET /open.mpg',
    ' - - [01/Jul/1995:00:00:00 -0600] "GET /no-host.mpg HTTP/1.0" 200 1',
    'a.example - alice [07/Jan/2024:23:30:00 +0900] "GET /v/x.mpg HTTP/1.0" 200 512',
    'a.example - - [31/Feb/2024:00:00:00 -0400] "GET /v/x.mpg HTTP/1.0" 200 512',
    'a.example - - [29/Feb/2024] "GET /w/x.mpg?s=1 HTTP/1.0" 404 -',
    'a.example - - [01/JUL/1995:00:00:00 -0600] "GET /a/X.MPG HTTP/1.0" 200 5000000000',
    'a.example - - [1/Jul/1995:00:00:00 -0600] "GET /a/x_mpg HTTP/1.0" 200 5',
    'a.example - - [1/Jul/1995] "GET /a/x.mpeg HTTP/1.0" 200 5',
    'a.example - - [01/Jul/0000:00:00:00 -0600] "GET / HTTP/1.0" 200 5',
    'a.example - - [01/July/1995:00:00:00 -0600] "GET / HTTP/1.0" 200 5',
    'a.example - - [00/Jul/1995:00:00:00 -0600] "GET / HTTP/1.0" +200 -5',
    'a.example - - [32/Jul/1995:00:00:00 -0600] "GET / HTTP/1.0" 2147483648 9223372036854775808',
    'A.example - - [01/Jul/19950] "GET /a/$x.mpg HTTP/1.0" 200 5 ',
    'b.example - - [note] [01/Jul/1995:00:00:00 -0600] "GET x.mpg" 200 1.5',
    'b.example - - [01/Aug/1995:00:00:00 -0600] "GET /say "hi" [1].mpg HTTP/1.0" 0200 ٣',
    'b.example - - [02/Jul/1995:00:00:00 -0600] "GET /a.mpg/b.mpg.mpg/$c.mpg HTTP/1.0" 200  7',
    'bé.example - - [02/Jul/1995:00:00:00 -0600] "GET /映像/\U0001f3ac.mpg HTTP/1.0" 200 7',
    'bé.example - - [02/Jul/1995:00:00:00 -0600] "GET /～.mpg HTTP/1.0" 200 7',
    'c.example - - [02/Jul/1995:00:00:00 -0600] "" 400 0',
    'c.example - - [02/Jul/1995:00:00:00 -0600] "GET /.mpg" 200 1 /outside.mpg',
    'c.example - - [02/Jul/1995:00:00:00 -0600] "GET /'
    + "long/" * 2000
    + '$.mpg HTTP/1.0" 414 -',
]

EDGE_CASE_RATING_LINES = [
    "",
    " ",
    "userId,movieId,rating,timestamp",
    "userId,movieId,rating,timestamp,note",
    ' 007 ,"3"," 4.5 ",10',
    "12.0,3,NaN,1e3",
    "+1,-2,-0.5,",
    "1,2",
    "1,2,3,4,5,6",
    ",,,",
    '1,2,"4.0,5',
    '1,2,4"0,5',
    '1,2,"4.0"x,5',
    '1,2, "4.0",5',
    '1,2,4.0,5,"extra',
    '"1""",2,.5,5.',
    "9223372036854775807,-9223372036854775808,3,9223372036854775808",
    "1,2," + "9" * 400 + ",5",
    "1,\t2,3,4",
]

EDGE_CASE_TAG_LINES = [
    "",
    "userId,movieId,tag,timestamp",
    '1,007,"say ""hi"", ok",5',
    "1,m7,Noir,5",
    "1,7.0,noir,5",
    '1,3,"",5',
    "1,3,,5",
    '1,3,"""",5',
    '1,3,"""quoted""",5',
    '1,3,"back\\",5',
    "1,3, null ,5",
    "1,3,NA",
    '1,3,5" disk,5',
    '1,3,"open,5',
    '1,3,"' + 'a"",' * 3000 + '",5',
    "1,3,café \U0001f3ac,5,extra",
]

TAG_TEXTS = [
    "Noir",
    "noir",
    " noir",
    "",
    "null",
    "café",
    "café",
    "～",
    "\U0001f3ac",
    'a, "b"',
    None,
]


def generate_log_lines(n, rng):
    """Generate skewed access log lines: about a third come from one host, and a third request one video."""
    lines = []
    for _ in range(n):
        host = (
            "proxy.example"
            if rng.random() < 1 / 3
            else f"h{rng.randrange(120)}.example"
        )
        name = (
            "hit.mpg"
            if rng.random() < 1 / 3
            else f"v{rng.randrange(40)}.{rng.choice(['mpg', 'gif'])}"
        )
        day = f"{rng.randint(1, 16):02d}/{rng.choice(['Jun', 'Jul'])}/1995"
        response = rng.choice(["200 1200", "304 0", "404 -"])
        lines.append(
            f'{host} - - [{day}:23:59:59 -0600] "GET /{rng.choice("ab")}/{name} HTTP/1.0" {response}'
        )
    return lines


def ratings(n, rng):
    """Generate learnable ratings with a hot user, a hot movie, 64-bit boundary ids and duplicate user-movie pairs."""
    users = [*range(60), -5, 2**32 + 1, 2**63 - 1]
    movies = [*range(45), 2**32 + 3, -(2**63)]
    rows = []
    for _ in range(n):
        user = 1 if rng.random() < 1 / 3 else rng.choice(users)
        movie = 3 if rng.random() < 1 / 3 else rng.choice(movies)
        rows.append(
            (
                user,
                movie,
                1 + (user % 3 + movie % 5 + rng.randrange(2)) / 2,
                rng.choice([None, -1, 5, 6]),
            )
        )
    rows += [(100 + i, 100 + i, 4.0, 7) for i in range(12)] + [
        (1, 200 + i, 3.0, 7) for i in range(14)
    ]
    return rows + [(2, 2, 0.0, 1), (2, 300, -1.0, 1), (2, 301, 11.0, 1)]


def generate_challenges(n, rng, first_id=0):
    """Generate challenge rows whose response is the majority of the first three bits; the fifth bit is constant."""
    rows = []
    for row_id in range(first_id, first_id + n):
        bits = [rng.choice((-1, 1)) for _ in range(N_FEATURES)]
        bits[4] = 1
        rows.append(
            [row_id, *bits, 1 if sum(bits[:3]) > 0 else rng.choice((-1, -1, 0))]
        )
    return rows


def generate_edge_case_challenges(n, rng, first_id):
    rows = generate_challenges(n, rng, first_id)
    rows[0][-1], rows[1][-1], rows[2][1], rows[3][N_FEATURES] = None, 9, None, None
    rows[4][10], rows[5][11] = 0, 7
    rows[6][1:] = rows[7][1:]
    rows[8][1:] = [None] * (N_FEATURES + 1)
    return rows


def challenge_lines(rng):
    rows = [[str(value) for value in row[1:]] for row in generate_challenges(30, rng)]
    edge_values = {
        0: "?",
        1: "1.5",
        2: "3000000000",
        3: "",
        5: " 1 ",
        6: "+1",
        7: "1e3",
        8: "9" * 20,
        9: ".5",
        10: '"1"',
    }
    for fields, (position, text) in zip(rows, edge_values.items(), strict=False):
        fields[position] = text
    rows[10][-1], rows[11][-1], rows[12][-1], rows[13][-1] = "9", "1.0", "-0", "0.5"
    return [
        ",".join(fields)
        for fields in [
            *rows,
            rows[20],
            rows[21][:50],
            rows[22] + ["x", ""],
            [""],
            [" "],
        ]
    ]


def generate_embeddings(rng):
    def sample_vector(cluster):
        return [rng.gauss(float(axis % 5 == cluster), 0.9) for axis in range(64)]

    rows = [
        (i, sample_vector(i % 5), rng.choice([None, -3, 0, 4, 70, 71]))
        for i in range(150)
    ]
    rows += [(200 + i, rows[0][1], 4) for i in range(5)]
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
        [None] + [1.0] * 63,
        [math.nan] * 64,
        [math.inf] + [1.0] * 63,
    ]
    return rows + [(2**40 + i, vector, 99) for i, vector in enumerate(invalid_vectors)]


def generate_edge_case_tables():
    rng = random.Random(7)

    def assign_files(lines, file_names):
        return [(rng.choice(file_names), line) for line in lines]

    invalid_ratings = [(None, 1, 3.0, 1), (1, None, 3.0, 1), (None,) * 4]
    invalid_ratings += [
        (900, 900, value, 1) for value in (None, math.nan, math.inf, -math.inf)
    ]
    rating_lines = [
        f"{user % 80},{movie},{value},{rng.randrange(9)}"
        for user, movie, value, _ in ratings(120, rng)
    ]
    rating_lines += [
        f"{500 + i % 4},{rng.randrange(60)},{rng.randint(1, 5)},9" for i in range(120)
    ]
    tags = [
        (user, movie, rng.choice(TAG_TEXTS), ts)
        for user, movie, _, ts in ratings(300, rng) + invalid_ratings * 3
    ]
    log = assign_files(
        generate_log_lines(600, rng) + EDGE_CASE_LOG_LINES * 2,
        ["a.gz", "007", "_b c+d%20/e.gz"],
    )
    return {
        "access_log": [*log, ("junk.gz", "junk")],
        "movie_ratings": ratings(900, rng) + invalid_ratings * 2,
        "movie_tags": tags,
        "rating_lines": assign_files(
            rating_lines + EDGE_CASE_RATING_LINES * 2, ["r1.csv", "r2.csv"]
        )
        + [("r3.csv", "1,777,2,3")],
        "tag_lines": assign_files(EDGE_CASE_TAG_LINES * 2, ["t1.csv", "t2.csv"]),
        "challenge_lines": assign_files(challenge_lines(rng), ["c1.csv", "c2.csv"]),
        "challenge_train": generate_edge_case_challenges(400, rng, -20),
        "challenge_test": generate_edge_case_challenges(120, rng, 2**40),
        "embeddings": generate_embeddings(rng),
    }


def write_table(path, name, rows):
    """Write rows as one Parquet file with the schema of the named table."""
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_folder(data_dir, tables):
    """Write every table to a data directory; those missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)
