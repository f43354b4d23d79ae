"""Reference SQL (DuckDB dialect) for the base tables, as common table expressions.

These state the same results as the Spark jobs in plain SQL over the delivered tables, written
independently of the DataFrame code, so the two can be compared on the same data. Each query's
reference SQL starts with ``WITH`` + :data:`BASE_CTES` and then selects from these names:

* ``flat`` - every change record typed, with its ``bad`` flag;
* ``store`` - one current row per log id of order status changes;
* ``credited`` - the store with ``user_id`` credited to the responsible user;
* ``users`` - the user dimension from every usable directory page.
"""

WHOLE = "[+-]?[0-9]+"


def whole_long(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '{WHOLE}') THEN TRY_CAST({expr} AS BIGINT) END)"


def whole_int(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '{WHOLE}') THEN TRY_CAST({expr} AS INTEGER) END)"


def _bad(expr: str, typed: str) -> str:
    return f"({expr} IS NOT NULL AND {typed} IS NULL)"


FLAT_CTE = f"""
flat AS (
  SELECT
    record_id AS id,
    TRY_CAST(created_at AS TIMESTAMP) AS created_at,
    action, entity, performer_kind,
    {whole_long("performer.id")} AS performer_id,
    {whole_long("performer.id")} AS user_id,
    {whole_long("old.id")} AS order_id,
    {whole_int("old.status.id")} AS old_status_id,
    old.status.name AS old_status_name,
    {whole_int("new.status.id")} AS new_status_id,
    new.status.name AS new_status_name,
    CAST(new.cart.total AS DECIMAL(18,2)) AS cart_total,
    CAST(old.cart.total AS DECIMAL(18,2)) AS old_cart_total,
    CAST(duration AS BIGINT) AS duration,
    list_filter(new.data.userFields, lambda f: f.value IS NOT NULL)[1].value.id AS new_resp_user_id,
    list_filter(old.data.userFields, lambda f: f.value IS NOT NULL)[1].value.id AS old_resp_user_id,
    list_transform(new.cart.items, lambda i: i.sku.item.category.id) AS new_category_ids,
    list_transform(old.cart.items, lambda i: i.sku.item.category.id) AS old_category_ids,
    batch_seq, page_number, pos,
    CASE
      WHEN {_bad("performer.id", whole_long("performer.id"))} THEN 'performer_id'
      WHEN {_bad("old.id", whole_long("old.id"))} THEN 'order_id'
      WHEN {_bad("old.status.id", whole_int("old.status.id"))} THEN 'old_status_id'
      WHEN {_bad("new.status.id", whole_int("new.status.id"))} THEN 'new_status_id'
    END AS bad_field,
    CASE
      WHEN {_bad("performer.id", whole_long("performer.id"))} THEN performer.id
      WHEN {_bad("old.id", whole_long("old.id"))} THEN old.id
      WHEN {_bad("old.status.id", whole_int("old.status.id"))} THEN old.status.id
      WHEN {_bad("new.status.id", whole_int("new.status.id"))} THEN new.status.id
    END AS raw_value
  FROM change_records
)"""

STORE_CTE = """
store AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_seq DESC, page_number DESC, pos DESC) AS rn
    FROM flat
    WHERE action = 'UPDATE' AND entity = 'Order' AND bad_field IS NULL
      AND old_status_id IS DISTINCT FROM new_status_id
  ) WHERE rn = 1
)"""

CREDITED_CTE = f"""
credited AS (
  SELECT * REPLACE (COALESCE({whole_long("new_resp_user_id")}, performer_id) AS user_id) FROM store
)"""

USER_PAGE_TYPE = (
    '{"data":{"usersFetcher":{"users":[{"id":"VARCHAR","name":{"firstName":"VARCHAR","lastName":"VARCHAR"},'
    '"role":{"name":"VARCHAR"},"banned":"BOOLEAN"}]}}}'
)

USERS_CTE = f"""
user_failures AS (
  SELECT fetch_id, batch_seq, page_number, http_status,
    CASE
      WHEN http_status <> 200 THEN 'http_error'
      WHEN body IS NULL THEN 'no_body'
      WHEN NOT json_valid(body) THEN 'not_json'
      WHEN json_exists(body, '$.errors') THEN 'errors'
      WHEN coalesce(json_type(body, '$.data.usersFetcher'), 'NULL') = 'NULL' THEN 'no_fetcher'
    END AS reason,
    body, fetched_at
  FROM user_pages
),
user_lists AS (
  SELECT batch_seq, page_number, CAST(fetched_at AS TIMESTAMP) AS fetched_at,
         from_json(body, '{USER_PAGE_TYPE}').data.usersFetcher.users AS users
  FROM user_failures WHERE reason IS NULL
),
scanned AS (
  SELECT batch_seq, page_number, CAST(p AS INTEGER) AS pos, fetched_at,
         users[p + 1].id AS id,
         users[p + 1].name.firstName AS first_name,
         users[p + 1].name.lastName AS last_name,
         users[p + 1].role.name AS role_name,
         coalesce(users[p + 1].banned, false) AS banned
  FROM (SELECT *, unnest(range(coalesce(len(users), 0))) AS p FROM user_lists)
),
users AS (
  SELECT id, first_name, last_name, role_name, batch_seq, page_number, pos FROM (
    SELECT {whole_long("id")} AS id, first_name, last_name, role_name, batch_seq, page_number, pos,
      row_number() OVER (PARTITION BY {whole_long("id")} ORDER BY batch_seq DESC, page_number DESC, pos DESC) AS rn
    FROM scanned WHERE NOT banned AND {whole_long("id")} IS NOT NULL
  ) WHERE rn = 1
)"""

BASE_CTES = ",".join([FLAT_CTE, STORE_CTE, CREDITED_CTE, USERS_CTE])


def with_base(body: str) -> str:
    """A full query: the base expressions followed by ``body`` (which may add more CTEs)."""
    body = body.strip()
    if body.upper().startswith("WITH RECURSIVE "):
        return "WITH RECURSIVE " + BASE_CTES + ",\n" + body[15:]
    if body.upper().startswith("WITH "):
        return "WITH " + BASE_CTES + ",\n" + body[5:]
    return "WITH " + BASE_CTES + "\n" + body


# The ten metrics per group, over a relation with the store's columns (DuckDB, exact integer
# arithmetic for the half-up rounding of non-negative ratios).
def kpi_select(group_cols: str) -> str:
    taken = (
        "(old_status_id IN (10, 18, 27, 30) AND new_status_id IS NOT NULL "
        "AND new_status_id NOT IN (10, 18, 27, 30))"
    )
    approved = "(old_status_id = 4 AND new_status_id = 3)"
    cross = "(coalesce(list_contains(new_category_ids, '8'), false) OR coalesce(list_contains(old_category_ids, '8'), false))"
    return f"""
  SELECT {group_cols},
    count(*) FILTER (WHERE {taken}) AS orders_taken,
    count(*) FILTER (WHERE {approved}) AS approved,
    count(*) FILTER (WHERE new_status_id = 13) AS rejected,
    count(*) FILTER (WHERE new_status_id = 32) AS trash,
    count(*) FILTER (WHERE {cross}) AS cross_sells,
    sum(CASE WHEN {approved} THEN cart_total ELSE 0 END) AS approved_minor,
    count(*) FILTER (WHERE new_status_id = 6) AS bought,
    count(*) FILTER (WHERE new_status_id = 11) AS buyout_base,
    sum(duration) AS talk_seconds"""


def half_up(num: str, den: str) -> str:
    """round(num / den, 2) half up for non-negative integers, as a double; 0 when den = 0."""
    return (
        f"(CASE WHEN ({den}) = 0 THEN 0.0 ELSE "
        f"CAST((200 * CAST({num} AS HUGEINT) + ({den})) // (2 * ({den})) AS DOUBLE) / 100 END)"
    )


def kpi_finish() -> str:
    """Metric columns from the totals of :func:`kpi_select`."""
    money = "CAST(round(approved_minor * 100) AS HUGEINT)"
    return f"""
    orders_taken, approved,
    {half_up("100 * approved", "orders_taken")} AS approval_pct,
    rejected, trash, cross_sells,
    CASE WHEN approved = 0 THEN 0.0 WHEN approved_minor IS NULL THEN NULL
         ELSE CAST((2 * {money} + 100 * approved) // (200 * approved) AS DOUBLE) / 100 END AS avg_check,
    CAST(approved_minor AS DOUBLE) / 100 AS approved_sum,
    {half_up("100 * bought", "buyout_base")} AS buyout_pct,
    CAST(floor(talk_seconds / 60) AS BIGINT) AS talk_minutes"""
