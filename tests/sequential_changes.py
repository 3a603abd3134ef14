"""A plain sequential replay of change requests over whole tables held in Python: the brute-force check."""

import unicodedata


def fold(text):
    nfd = unicodedata.normalize("NFD", text)
    return "".join(c for c in nfd if not unicodedata.category(c).startswith("M")).lower()


def replay(tables, requests):
    """tables: dict of lists of dict rows; requests: list of dict rows. Returns {request_id: (status, rows)}."""
    orders = {r["order_id"]: dict(r) for r in tables["orders"]}
    children = {name: [dict(r) for r in tables[name]] for name in ("order_items", "deliveries", "feedback")}
    customers = {r["customer_id"]: dict(r) for r in tables["customers"]}
    restaurants = {r["restaurant_id"] for r in tables["restaurants"]}
    lookups = {"city": ({r["location_id"]: fold(r["city"]) for r in tables["locations"]}, "customers", "location_id"),
               "cuisine": ({r["cuisine_id"]: fold(r["cuisine_name"]) for r in tables["cuisines"]}, "customers",
                           "cuisine_id"),
               "route": ({r["route_id"]: fold(r["route_name"]) for r in tables["routes"]}, "deliveries", "route_id")}
    out = {}
    for q in sorted(requests, key=lambda r: r["request_id"]):
        ent, act = q["entity"], q["action"]
        old = q["old_key"].strip() if q["old_key"] is not None else None
        new = q["new_key"].strip() if q["new_key"] is not None else None
        status, rows = "unknown", 0
        if ent == "order" and act == "delete" and old in orders:
            del orders[old]
            rows = 1
            for name, lst in children.items():
                keep = [r for r in lst if r["order_id"] != old]
                rows += len(lst) - len(keep)
                children[name] = keep
            status = "applied"
        elif ent == "order" and act == "rekey" and old in orders:
            if new is None or new in orders:
                status = "refused"
            else:
                orders[new] = dict(orders.pop(old), order_id=new)
                rows = 1
                for lst in children.values():
                    for r in lst:
                        if r["order_id"] == old:
                            r["order_id"] = new
                            rows += 1
                status = "applied"
        elif ent == "customer" and act == "delete" and old in customers:
            if any(o["customer_id"] == old for o in orders.values()):
                status = "refused"
            else:
                del customers[old]
                status, rows = "applied", 1
        elif ent == "customer" and act == "rekey" and old in customers:
            if new is None or new in customers:
                status = "refused"
            else:
                customers[new] = dict(customers.pop(old), customer_id=new)
                rows = 1
                for o in orders.values():
                    if o["customer_id"] == old:
                        o["customer_id"] = new
                        rows += 1
                status = "applied"
        elif ent == "restaurant" and act == "delete":
            try:
                key = int(float(old))
            except (TypeError, ValueError):
                key = None
            if key in restaurants:
                if any(o["restaurant_id"] == key for o in orders.values()):
                    status = "refused"
                else:
                    restaurants.discard(key)
                    status, rows = "applied", 1
        elif ent in lookups and act == "delete":
            members, child, col = lookups[ent]
            hit = [i for i, f in members.items() if f == fold(old)]
            if hit:
                rows = 1
                del members[hit[0]]
                target = customers.values() if child == "customers" else children["deliveries"]
                for r in target:
                    if r[col] == hit[0]:
                        r[col] = None
                        rows += 1
                status = "applied"
        out[q["request_id"]] = (status, rows)
    return out
