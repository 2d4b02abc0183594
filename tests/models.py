"""Sequential models: plain Python loops that apply one request or
event at a time, used to check the set-at-a-time Spark jobs."""

from __future__ import annotations

import json
import re
from datetime import timedelta

HEX40 = re.compile(r"^(0x)?[0-9a-fA-F]{40}\Z")
EMAIL = re.compile(r"^[^\W]+@[A-Za-z_]+\.[A-Za-z]{2,3}\n?\Z")


def _json_int(text, low, high):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if low <= v <= high else None


def _addr(a):
    if a is None:
        return None
    a = a.lower()
    return a[2:] if a.startswith("0x") else a


def replay(events, orders):
    """events: dicts of order_events rows; orders: dict id -> (timestamp, customer_address).
    Returns {event_id: (order_id, action, message)}."""
    first = {}
    for e in events:
        cur = first.get(e["event_id"])
        if cur is None or e["received_at"] < cur["received_at"]:
            first[e["event_id"]] = e
    state = {}
    out = {}
    for e in sorted(first.values(), key=lambda e: (e["ts"], e["event_id"])):
        oid = _json_int(e["order_id_json"].strip() if e["order_id_json"] is not None else None, 1, 2**63 - 1)
        act = e["action"]
        if act not in ("pay", "pickup", "deliver"):
            out[e["event_id"]] = (oid, act, "Unknown action.")
            continue
        if e["order_id_json"] is None:
            out[e["event_id"]] = (oid, act, "Missing order id.")
            continue
        if oid is None or oid not in orders or orders[oid][0] > e["ts"]:
            out[e["event_id"]] = (oid, act, "Invalid order id.")
            continue
        st = state.setdefault(oid, {"status": "CREATED", "paid": False, "courier": None})
        cust = _addr(orders[oid][1])
        actor = e["actor_address"]
        keys = None
        if not e["has_keys"]:
            keys = "Missing keys."
        elif not e["has_passphrase"]:
            keys = "Missing passphrase."
        elif not e["credentials_ok"]:
            keys = "Invalid credentials."
        msg = None
        if act == "pay":
            if keys:
                msg = keys
            elif actor is None or _addr(actor) != cust:
                msg = "Insufficient funds."
            elif st["paid"]:
                msg = "Transfer already complete."
            else:
                st["paid"] = True
        elif act == "pickup":
            if st["status"] != "CREATED":
                msg = "Invalid order id."
            elif actor is None or actor == "":
                msg = "Missing address."
            elif not HEX40.match(actor):
                msg = "Invalid address."
            elif not st["paid"]:
                msg = "Transfer not complete."
            else:
                st["status"], st["courier"] = "PENDING", actor
        else:
            if st["status"] != "PENDING":
                msg = "Invalid order id."
            elif keys:
                msg = keys
            elif actor is None or _addr(actor) != cust:
                msg = "Invalid customer account."
            elif _addr(st["courier"]) == "0" * 40:
                msg = "Delivery not complete."
            else:
                st["status"] = "COMPLETE"
        out[e["event_id"]] = (oid, act, msg)
    return out


def valid_email(e):
    return e is not None and len(e) <= 256 and EMAIL.match(e) is not None


def accounts(users, requests):
    """Sequential account service.  Returns {request_id: dict of verdict fields}."""
    live = {u["email"].lower(): dict(u) for u in users}
    revoked_open = {}
    out = {}
    for r in sorted(requests, key=lambda r: (r["ts"], r["request_id"])):
        kind, email = r["kind"], r["email"]
        key = email.lower() if email is not None else None
        if kind in ("register_customer", "register_courier"):
            msg = None
            for f in ("forename", "surname", "email"):
                if r[f] is None or r[f] == "":
                    msg = f"Field {f} is missing."
                    break
            if msg is None and not r["password_len"]:
                msg = "Field password is missing."
            if msg is None and not valid_email(email):
                msg = "Invalid email."
            if msg is None and not (8 <= r["password_len"] <= 256):
                msg = "Invalid password."
            if msg is None and key in live:
                msg = "Email already exists."
            if msg is None:
                role = "customer" if kind == "register_customer" else "courier"
                live[key] = {"email": email, "credential_digest": r["credential_digest"],
                             "forename": r["forename"], "surname": r["surname"], "role_name": role}
                if key in revoked_open:
                    rid = revoked_open.pop(key)
                    out[rid]["expires_at"] = min(out[rid]["expires_at"], r["ts"])
            out[r["request_id"]] = {"kind": kind, "message": msg}
        elif kind == "delete":
            if key is not None and key in live:
                del live[key]
                out[r["request_id"]] = {"kind": kind, "message": None, "revoked_at": r["ts"],
                                        "expires_at": r["ts"] + timedelta(hours=1)}
                revoked_open[key] = r["request_id"]
            else:
                out[r["request_id"]] = {"kind": kind, "message": "Unknown user."}
        elif kind == "login":
            if email is None or email == "":
                msg = "Field email is missing."
            elif not r["password_len"] or r["credential_digest"] is None:
                msg = "Field password is missing."
            elif not valid_email(email):
                msg = "Invalid email."
            elif key not in live or live[key]["credential_digest"] != r["credential_digest"]:
                msg = "Invalid credentials."
            else:
                msg = None
            res = {"kind": kind, "message": msg}
            if msg is None:
                u = live[key]
                res.update(role_name=u["role_name"], forename=u["forename"], surname=u["surname"],
                           expires_at=r["ts"] + timedelta(hours=1))
            out[r["request_id"]] = res
    return out


def _records(content):
    import csv
    import io

    return list(csv.reader(io.StringIO(content, newline="")))


_PRICE = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\Z")


def price_ok(text):
    from decimal import ROUND_HALF_UP, Decimal

    t = text.strip()
    if not _PRICE.match(t):
        return False
    return Decimal(t).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP) > 0


def catalog_import(uploads, product_names):
    """Sequential import: {upload_id: (accepted, message, products_added)}."""
    known = {n.lower() for n in product_names}
    out = {}
    for u in sorted(uploads, key=lambda u: (u["uploaded_at"], u["upload_id"])):
        if u["content"] is None:
            out[u["upload_id"]] = (False, "Field file is missing.", 0)
            continue
        recs = _records(u["content"])
        msg = None
        for i, r in enumerate(recs):
            if len(r) != 3:
                msg = f"Incorrect number of values on line {i}."
                break
        if msg is None:
            for i, r in enumerate(recs):
                if not price_ok(r[2]):
                    msg = f"Incorrect price on line {i}."
                    break
        if msg is None:
            seen = set()
            for r in recs:
                n = r[1].lower()
                if r[1] == "" or n in known or n in seen:
                    msg = f"Product {r[1]} already exists."
                    break
                seen.add(n)
        if msg is None:
            known |= {r[1].lower() for r in recs}
            out[u["upload_id"]] = (True, None, len(recs))
        else:
            out[u["upload_id"]] = (False, msg, 0)
    return out


def placed_items(payload, products, ts):
    """The (product_id, quantity) items of a valid order request, else None; products: id -> (price, added_at)."""
    try:
        body = json.loads(payload)
    except ValueError:
        return None
    items = body.get("requests") if isinstance(body, dict) else None
    if not isinstance(items, list):
        return None
    out = []
    for x in items:
        product, quantity = (x.get(k) if isinstance(x, dict) else None for k in ("id", "quantity"))
        if not all(isinstance(v, int) and not isinstance(v, bool) for v in (product, quantity)):
            return None
        added_at = products.get(product, (None, ts.max))[1]
        if not (product > 0 and 0 < quantity <= 2**31 - 1) or added_at is not None and added_at > ts:
            return None
        out.append((product, quantity))
    address = body.get("address")
    return out if isinstance(address, str) and HEX40.match(address) else None


def refreshed_statistics(t):
    """{product name: [sold, waiting]} after one request, upload and event at a time; t: table name -> rows as dicts."""
    products = {p["id"]: (p["name"], None) for p in t["shop_products"]}
    last = max([*products, *(x["product_id"] for k in ("product_categories", "order_lines") for x in t[k])])
    verdicts = catalog_import(t["catalog_uploads"], [name for name, _ in products.values()])
    for u in sorted(t["catalog_uploads"], key=lambda u: (u["uploaded_at"], u["upload_id"])):
        if verdicts[u["upload_id"]][0]:
            for record in _records(u["content"]):
                last += 1
                products[last] = (record[1], u["uploaded_at"])
    orders = {o["id"]: (o["timestamp"], o["customer_address"]) for o in t["shop_orders"]}
    lines = [(x["order_id"], x["product_id"], x["quantity"]) for x in t["order_lines"]]
    last = max([*orders, *(x[0] for x in lines)])
    for r in sorted(t["order_requests"], key=lambda r: (r["ts"], r["request_id"])):
        items = placed_items(r["payload"], products, r["ts"])
        if items is not None:
            last += 1
            orders[last] = (r["ts"], json.loads(r["payload"])["address"])
            lines += [(last, p, q) for p, q in items]
    delivered = {order for order, action, message in replay(t["order_events"], orders).values() if message is None and action == "deliver"}
    found = {}
    for order, product, quantity in lines:
        if order in orders:
            found.setdefault(products.get(product, (None,))[0], [0, 0])[order not in delivered] += quantity
    return found
