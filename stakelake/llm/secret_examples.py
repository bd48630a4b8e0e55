"""Made-up labelled findings that train a first secret classifier.

They stand in until reviewers have labelled findings of their own. No value here is a real
credential: all are drawn at random in the shape of common keys, hashes, identifiers and paths.
"""

from __future__ import annotations

import random
import string
import uuid

HEX, ALNUM = "0123456789abcdef", string.ascii_letters + string.digits
#: Words of identifiers, file names and prose that secrets rarely hold.
WORDS = """access account action active address archive article backup batch branch browser build
button cache client cluster color column comment common config connect content control count
create current customer data database default delete deploy detail device directory document
domain download element email error event example export feature field file filter folder format
function global group handler header history image import index input install integration item
label language layout library license limit link list local manager message method model module
monitor name network notification number object option order output package page parameter parent
password path pattern payment person placeholder platform plugin policy port primary print process
product profile project property query queue random record region release remote report request
resource response result return sample schema screen script search secondary section security
select server service session setting shared simple size source standard start state status
storage string style summary support switch system table target task template test text theme
thread time title token total transfer type update upload user utility value version video view
widget window worker wrapper your here change""".split()
SECRET_NAMES = "token secret password passwd pwd api_key apikey access_key secret_key auth_token client_secret private_key credential".split()
OTHER_NAMES = "commit sha1 sha256 md5 checksum digest revision etag id uuid build version file path url image isbn order session_name class function icon".split()


def labelled_findings(count: int = 4000, seed: int = 7) -> list[tuple[str, str, bool]]:
    """Findings as (text before the value, the value, whether it is a secret), half of them secrets."""
    rng = random.Random(seed)
    some = lambda letters, low, high: "".join(rng.choices(letters, k=rng.randint(low, high)))
    words = lambda low, high, by: by.join(rng.choices(WORDS, k=rng.randint(low, high)))
    camel = lambda: "".join(w.capitalize() for w in rng.choices(WORDS, k=rng.randint(2, 5)))
    secret = [
        lambda: some(HEX, 12, 64),
        lambda: some(ALNUM, 20, 48),
        lambda: some(ALNUM + "+/", 32, 64) + "=" * rng.randint(0, 2),
        lambda: rng.choice(["AKIA", "ASIA"]) + some(string.ascii_uppercase + string.digits, 16, 16),
        lambda: rng.choice(["ghp_", "gho_", "sk-", "xoxb-", "glpat-", "npm_"]) + some(ALNUM, 24, 40),
        lambda: some(ALNUM + "!#%&*?@^-_", 10, 20),
    ]
    plain = [
        lambda: words(2, 6, "/") + rng.choice(["", ".txt", ".html", str(rng.randint(1, 99))]),
        lambda: words(2, 5, "-") + f"-{rng.randint(1, 9999)}",
        lambda: words(2, 5, "_") + rng.choice(["", str(rng.randint(1, 99))]),
        lambda: camel() + rng.choice(["", str(rng.randint(1, 9))]),
        lambda: some(string.digits, 9, 20),
        lambda: "-".join(some(string.digits, 2, 5) for _ in range(4)),
        lambda: "your-" + words(1, 3, "-") + "-here",
    ]
    hashes = [lambda: some(HEX, 40, 40), lambda: some(HEX, 32, 32), lambda: some(HEX, 64, 64), lambda: str(uuid.UUID(int=rng.getrandbits(128)))]
    ties = [" = \"", "=", ": ", ": \"", "=\"", " "]
    prose = lambda: words(2, 6, " ") + " "
    out = []
    for k in range(count):
        if k % 2:
            fixed = k % 16 == 1  # keys that their own form gives away, without a name before them
            value = rng.choice(secret[3:5] if fixed else secret)()
            out.append((prose() + ("" if fixed else rng.choice(SECRET_NAMES) + rng.choice(ties)), value, True))
        elif k % 4:
            out.append((prose() + rng.choice(OTHER_NAMES) + rng.choice(ties), rng.choice(hashes)(), False))
        else:
            name = rng.choice(["", "", rng.choice(OTHER_NAMES + SECRET_NAMES) + rng.choice(ties)])
            out.append((prose() + name, rng.choice(plain)(), False))
    return out
