"""Row-by-row reference implementations of the order-dependent loads.

They process one request or change at a time, the way a trigger loop would, and serve only
as test oracles for the set-based Spark jobs on small tables.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq

DEVICE_TYPES = {1, 2, 3}


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def once(rows, key):
    seen, out = set(), []
    for r in rows:
        if r[key] not in seen:
            seen.add(r[key])
            out.append(r)
    return out


def _static_request_reason(r, stored_chips):
    e, c, ty, n = r["email"], r["chip_id"], r["device_type"], r["device_name"]
    if e is None or len(e) > 100:
        return "email"
    if c is None or len(c) > 16 or c != c.upper():
        return "chip"
    if ty is None or ty not in DEVICE_TYPES:
        return "type"
    if n is not None and len(n) > 20:
        return "name"
    if c in stored_chips:
        return "duplicate_chip"
    return None


def _owners(accounts):
    owner = {}
    for a in accounts:
        if a["email"] is not None:
            cur = owner.get(a["email"])
            if cur is None or a["account_id"] < cur["account_id"]:
                owner[a["email"]] = a
    return owner


def view_insert(folder, quota=False):
    accounts, devices = table(folder, "accounts"), table(folder, "devices")
    requests = sorted(once(table(folder, "device_requests"), "request_id"), key=lambda r: (r["received_ts"], r["request_id"]))
    owner = _owners(accounts)
    stored_chips = {d["chip_id"] for d in devices if d["chip_id"] is not None}
    counts = {}
    for d in devices:
        counts[d["account_id"]] = counts.get(d["account_id"], 0) + 1
    next_account = max(a["account_id"] for a in accounts)
    next_device = max(d["device_id"] for d in devices)
    new_accounts, taken, used = {}, set(), {}
    out = {}
    # Resolve final account ids for quota output: emails that get a new account.
    for r in requests:
        reason = _static_request_reason(r, stored_chips)
        if reason is None and r["chip_id"] in taken:
            reason = "duplicate_chip"
        acc = owner.get(r["email"]) if r["email"] is not None else None
        acc_id = acc["account_id"] if acc else new_accounts.get(r["email"])
        if reason is None and quota:
            if acc is not None:
                limit = acc["devices_limit"]
                have = counts.get(acc["account_id"], 0) + used.get(acc["account_id"], 0)
                if limit is None or have >= limit:
                    reason = "quota"
            elif acc_id is not None:
                if used.get(acc_id, 0) >= 5:
                    reason = "quota"
        if reason is None:
            if acc is None and acc_id is None:
                next_account += 1
                acc_id = new_accounts[r["email"]] = next_account
            next_device += 1
            taken.add(r["chip_id"])
            used[acc_id] = used.get(acc_id, 0) + 1
            name = r["device_name"]
            if not quota and name == "Device":
                name = f"Device {next_device}"
            out[r["request_id"]] = ["accepted", None, acc_id, next_device, name]
        else:
            out[r["request_id"]] = ["rejected", reason, acc_id, None, None]
    if not quota:
        for row in out.values():
            if row[0] == "rejected":
                row[2] = None
    return out, new_accounts


def quota_load(folder):
    accounts = table(folder, "accounts")
    requests = once(table(folder, "device_requests"), "request_id")
    decided, new_accounts = view_insert(folder, quota=True)
    owner = _owners(accounts)
    result = {}
    for r in requests:
        status, reason, acc_id, device_id, _ = decided[r["request_id"]]
        if reason == "email":
            acc_id = None
        else:
            acc = owner.get(r["email"])
            acc_id = acc["account_id"] if acc else new_accounts.get(r["email"])
        result[r["request_id"]] = (r["request_id"], status, reason, acc_id, device_id)
    return sorted(result.values())


def view_insert_rows(folder):
    decided, _ = view_insert(folder, quota=False)
    return sorted((rid, s, reason, acc, dev, name) for rid, (s, reason, acc, dev, name) in decided.items())


def route_inserts(folder):
    accounts = table(folder, "accounts")
    changes = sorted(
        [c for c in once(table(folder, "account_changes"), "change_id") if c["op"] == "insert"],
        key=lambda c: (c["change_ts"], c["change_id"]),
    )

    def shard(e):
        if e is None:
            return None
        return "ru" if e.endswith(".ru") else "com" if e.endswith(".com") else None

    ids = {a["account_id"] for a in accounts if shard(a["email"])}
    emails = {a["email"] for a in accounts if shard(a["email"])}
    out = []
    for c in changes:
        sc = c["set_columns"] or []
        email = c["email"] if "email" in sc else None
        limit = c["users_count_limit"] if "users_count_limit" in sc else 5
        s = shard(email)
        if c["account_id"] is None:
            reason = "id"
        elif email is None or len(email) > 100:
            reason = "email"
        elif s is None:
            reason = "unroutable"
        elif limit is not None and not 0 <= limit <= 255:
            reason = "range"
        elif c["account_id"] in ids:
            reason = "duplicate_id"
        elif email in emails:
            reason = "duplicate_email"
        else:
            reason = None
        if reason is None:
            ids.add(c["account_id"])
            emails.add(email)
            out.append((c["change_id"], c["account_id"], email, s, "accepted", None))
        else:
            out.append((c["change_id"], c["account_id"], email, None, "rejected", reason))
    return sorted(out)


DEVICE_FIELDS = ["chip_id", "device_name", "device_type", "powered_by", "account_id", "description"]
DEVICE_DEFAULTS = {"device_name": "Device", "powered_by": False, "description": ""}


def change_device(state, c, accounts):
    """Apply one device change to ``state`` (device id -> values) if every rule allows it."""
    op, dev, sc = c["op"], c["device_id"], c["set_columns"] or []
    if op == "insert":
        row = {k: (c[k] if k in sc else DEVICE_DEFAULTS.get(k)) for k in DEVICE_FIELDS}
        chip, name = row["chip_id"], row["device_name"]
        bad = (
            dev in state
            or chip is None
            or len(chip) > 16
            or chip != chip.upper()
            or row["device_type"] not in DEVICE_TYPES
            or (name is not None and len(name) > 20)
            or row["account_id"] is None
            or row["account_id"] not in accounts
            or any(r["chip_id"] == chip for r in state.values())
        )
        if not bad:
            if name == "Device":
                row["device_name"] = f"Device {dev}"
            state[dev] = row
    elif op == "update":
        if any(k in sc for k in ("chip_id", "device_type", "powered_by")) or dev not in state:
            return
        if "account_id" in sc and (c["account_id"] is None or c["account_id"] not in accounts):
            return
        state[dev] = state[dev] | {k: c[k] for k in ("device_name", "description", "account_id") if k in sc}
    elif op == "delete":
        state.pop(dev, None)


def apply_device_changes(folder):
    """Apply the device change feed one change at a time; returns (devices, audit lines)."""
    accounts = {a["account_id"] for a in table(folder, "accounts")}
    state = {d["device_id"]: {k: d[k] for k in DEVICE_FIELDS} for d in table(folder, "devices")}
    changes = sorted(once(table(folder, "device_changes"), "change_id"), key=lambda c: (c["change_ts"], c["change_id"]))
    audit = []
    for c in changes:
        dev = c["device_id"]
        before = state.get(dev)
        change_device(state, c, accounts)
        if before is not None and dev not in state:
            name = before["device_name"]
            msg = None if name is None else "Было удалено устройство с именем " + name
            audit.append((c["change_id"], dev, name, msg))
    devices = sorted((d, r["chip_id"], r["device_name"], r["device_type"], r["powered_by"], r["account_id"], r["description"]) for d, r in state.items())
    return devices, sorted(audit)


def device_history(accounts, devices, device_changes, account_changes):
    """Both feeds applied one change at a time; each version of a device as the history lists it."""
    refused = set(apply_account_changes(accounts, devices, account_changes)[2])
    held = {a["account_id"] for a in accounts}
    state, versions = {}, {}

    def note(dev, before, ts):
        """End the version before this change and begin the next, as far as the device changed."""
        now = state.get(dev)
        if now == before:
            return
        if before is not None:
            versions[dev][-1][1] = ts
        if now is not None:
            versions.setdefault(dev, []).append([ts, None, now])

    for d in devices:
        state[d["device_id"]] = {k: d[k] for k in DEVICE_FIELDS}
        note(d["device_id"], None, None)
    feeds = [(c["change_ts"], 0, c["change_id"], c) for c in once(device_changes, "change_id")]
    feeds += [(c["change_ts"], 1, c["change_id"], c) for c in once(account_changes, "change_id") if c["change_id"] not in refused]
    for ts, feed, _, c in sorted(feeds, key=lambda x: x[:3]):
        if feed == 0:
            before = state.get(c["device_id"])
            change_device(state, c, held)
            note(c["device_id"], before, ts)
            continue
        if c["op"] == "insert":
            held.add(c["account_id"])
        if c["op"] not in ("delete", "rekey"):
            continue
        held.remove(c["account_id"])
        if c["op"] == "rekey":
            held.add(c["new_account_id"])
        for dev in [d for d, r in state.items() if r["account_id"] == c["account_id"]]:
            before = state.pop(dev)
            if c["op"] == "rekey":
                state[dev] = before | {"account_id": c["new_account_id"]}
            note(dev, before, ts)
    fields = ["chip_id", "device_name", "device_type", "powered_by", "account_id", "description"]
    return [(dev, n, *v[:2], *(v[2][k] for k in fields)) for dev, rows in versions.items() for n, v in enumerate(rows, 1)]


def apply_account_changes(accounts, devices, changes):
    """Apply account changes one at a time to rows; returns (accounts, devices, refused change ids)."""
    held = {a["account_id"]: dict(a) for a in accounts}
    owned = {}
    for d in devices:
        owned.setdefault(d["account_id"], []).append(dict(d))
    emails = {}
    for a in accounts:
        emails[a["email"]] = emails.get(a["email"], 0) + 1
    refused = []
    limits = ("devices_limit", "users_count_limit")
    for c in sorted(once(changes, "change_id"), key=lambda c: (c["change_ts"], c["change_id"])):
        op, at, new, sc = c["op"], c["account_id"], c["new_account_id"], c["set_columns"] or []
        beyond = any(k in sc and c[k] is not None and not 0 <= c[k] <= 255 for k in limits)
        if op == "insert":
            email = c["email"] if "email" in sc else None
            ok = at is not None and at not in held and email is not None and len(email) <= 100 and not emails.get(email) and not beyond
            if ok:
                held[at] = {"account_id": at, "email": email, "create_date": c["change_ts"].date(), "last_login_date": None, "creator_id": None}
                held[at].update({k: c[k] if k in sc else 5 for k in limits})
                emails[email] = 1
        elif op == "update":
            ok = at in held and not beyond and not {"account_id", "email"} & set(sc)
            if ok:
                held[at].update({k: c[k] for k in limits if k in sc})
        elif op == "delete":
            ok = at in held
            if ok:
                emails[held.pop(at)["email"]] -= 1
                owned.pop(at, None)
        elif op == "rekey":
            ok = at in held and new is not None and new not in held
            if ok:
                held[new] = held.pop(at) | {"account_id": new}
                moved = [d | {"account_id": new} for d in owned.pop(at, [])]
                owned[new] = owned.get(new, []) + moved
        else:
            ok = False
        if not ok:
            refused.append(c["change_id"])
    return list(held.values()), [d for rows in owned.values() for d in rows], sorted(refused)


def account_rows(accounts, devices):
    """Accounts as the change feed's report lists them."""
    counts = {}
    for d in devices:
        counts[d["account_id"]] = counts.get(d["account_id"], 0) + 1
    fields = ("account_id", "email", "devices_limit", "users_count_limit", "create_date")
    return sorted((tuple(a[k] for k in fields) + (counts.get(a["account_id"], 0),) for a in accounts), key=repr)
