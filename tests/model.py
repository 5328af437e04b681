"""A plain-Python model of delivery validation and the sequential load.

It walks deliveries one at a time in arrival order, exactly as the rules are
stated, so the distributed implementation can be compared with it on small
tables.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

INT_CELL = re.compile(r"[+-]?[0-9]+")
DECIMAL_CELL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPECIAL = {"NaN", "Inf", "-Inf", "Infinity", "+Infinity", "-Infinity"}
EMAIL = re.compile(r"[^@ \t\n\x0b\f\r]+@[^@ \t\n\x0b\f\r]+\.[^@ \t\n\x0b\f\r]+")


def parse_int(s):
    if s is None or not INT_CELL.fullmatch(s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def parse_price(s):
    if s is None:
        return None
    if s in SPECIAL:
        return float(s.replace("Inf", "inf")) if "Inf" in s and "Infinity" not in s else float(s)
    if DECIMAL_CELL.fullmatch(s):
        return float(s)
    return None


def price_decimal(p):
    if p is None or math.isnan(p) or math.isinf(p):
        return None
    d = Decimal(repr(p)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal("10000000000") else None


def email_ok(e):
    return e is not None and EMAIL.fullmatch(e) is not None


def too_long(s):
    return len(s.rstrip(" ")) > 255


def cut(s):
    return s[:255] if len(s) > 255 else s


def users_complete(rows):
    out = []
    for r in rows:
        i = parse_int(r["id"])
        if i is not None and r["name"] is not None and r["email"] is not None:
            out.append(dict(id=i, name=r["name"], email=r["email"], batch_id=r["batch_id"], line_no=r["line_no"]))
    return out


def products_complete(rows):
    out = []
    for r in rows:
        i, p = parse_int(r["id"]), parse_price(r["price"])
        if i is not None and p is not None and r["name"] is not None:
            out.append(dict(id=i, name=r["name"], price=p, batch_id=r["batch_id"], line_no=r["line_no"], text=r["price"]))
    return out


def orders_complete(rows):
    out = []
    for r in rows:
        vals = [parse_int(r[c]) for c in ("id", "user_id", "product_id", "quantity")]
        if all(v is not None for v in vals):
            out.append(dict(zip(("id", "user_id", "product_id", "quantity"), vals), batch_id=r["batch_id"], line_no=r["line_no"]))
    return out


def price_positive(p):
    # NaN counts as greater than every number
    return math.isnan(p) or p > 0


def validate(users, products, orders):
    """Per-batch valid sets (same-delivery parents)."""
    uc, pc, oc = users_complete(users), products_complete(products), orders_complete(orders)
    uv = [u for u in uc if email_ok(u["email"])]
    pv = [p for p in pc if price_positive(p["price"])]
    omq = [o for o in oc if o["quantity"] >= 1]
    uids = {(u["batch_id"], u["id"]) for u in uv}
    pids = {(p["batch_id"], p["id"]) for p in pv}
    ov = [o for o in omq if (o["batch_id"], o["user_id"]) in uids and (o["batch_id"], o["product_id"]) in pids]
    return uc, pc, oc, uv, pv, omq, ov


def load(deliveries, users, products, orders, known_parents=False):
    """Sequential load; returns (statuses, stored users, products, orders, violations)."""
    _, _, _, uv, pv, omq, _ = validate(users, products, orders)
    ub, pb, ob = defaultdict(list), defaultdict(list), defaultdict(list)
    for u in uv:
        ub[u["batch_id"]].append(u)
    for p in pv:
        pb[p["batch_id"]].append(p)
    for o in omq:
        ob[o["batch_id"]].append(o)
    su, sp, so = {}, {}, {}
    semail = {}
    statuses, viol = {}, []
    for d in sorted(deliveries, key=lambda d: (d["received_at"], d["batch_id"])):
        b = d["batch_id"]
        us, ps = ub[b], pb[b]
        uid = {u["id"] for u in us}
        pid = {p["id"] for p in ps}
        if known_parents:
            os_ = [o for o in ob[b] if (o["user_id"] in uid or o["user_id"] in su) and (o["product_id"] in pid or o["product_id"] in sp)]
        else:
            os_ = [o for o in ob[b] if o["user_id"] in uid and o["product_id"] in pid]
        v = []
        for table, rows, key, stored in (
            ("users", us, "id", su), ("users", us, "email", semail), ("products", ps, "id", sp), ("orders", os_, "id", so)
        ):
            cnt = Counter(r[key] for r in rows)
            cons = "email_unique" if key == "email" else "primary_key"
            for k, n in cnt.items():
                n2 = n + (1 if k in stored else 0)
                if n2 >= 2:
                    v.append((b, table, cons, str(k), n2))
        lc = Counter()
        for u in us:
            if too_long(u["name"]) or too_long(u["email"]):
                lc[("users", u["id"])] += 1
        for p in ps:
            if too_long(p["name"]):
                lc[("products", p["id"])] += 1
        for (t, i), n in lc.items():
            v.append((b, t, "length_255", str(i), n))
        pc_, nf = Counter(), Counter()
        for p in ps:
            dec = price_decimal(p["price"])
            if dec is None:
                nf[p["id"]] += 1
            elif dec <= 0:
                pc_[p["id"]] += 1
        for i, n in pc_.items():
            v.append((b, "products", "price_positive", str(i), n))
        for i, n in nf.items():
            v.append((b, "products", "numeric_fit", str(i), n))
        if v:
            statuses[b] = ("failed", 0, 0, 0)
            viol.extend(v)
        else:
            statuses[b] = ("loaded", len(us), len(ps), len(os_))
            for u in us:
                su[u["id"]] = dict(id=u["id"], name=cut(u["name"]), email=cut(u["email"]), batch_id=b)
                semail[u["email"]] = u["id"]
            for p in ps:
                sp[p["id"]] = dict(id=p["id"], name=cut(p["name"]), price=price_decimal(p["price"]), batch_id=b)
            for o in os_:
                so[o["id"]] = dict(id=o["id"], user_id=o["user_id"], product_id=o["product_id"], quantity=o["quantity"], batch_id=b)
    return statuses, su, sp, so, viol
