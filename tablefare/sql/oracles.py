"""Reference SQL for the queries, in DuckDB's dialect, over the raw tables as views.

Each statement restates a query's definition independently of the Spark code,
often by another route: trailing windows are RANGE frames over a generated
date series instead of prefix sums, ranks are counts of strictly better rows
instead of the distributed rank, and money is summed in DECIMAL. Ratios are
rounded on integers, ``sign(n) * ((2|n| + d) // 2d)``, so both engines agree
on every tie. Tests run these statements against the same tables and compare.
"""

from __future__ import annotations


def _clean(col: str) -> str:
    """Trim spaces only; empty becomes NULL."""
    return f"nullif(trim({col}, ' '), '')"


def _bool(expr: str) -> str:
    word = f"upper(trim({expr}, ' '))"
    return (
        f"CASE WHEN {word} IN ('TRUE','1','YES','Y') THEN true "
        f"WHEN {word} IN ('FALSE','0','NO','N') THEN false END"
    )


def _dec(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+(\\.[0-9]+)?') "
        f"THEN try_cast({expr} AS DECIMAL(10,2)) END"
    )


def _int(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN try_cast({expr} AS INTEGER) END"


_TS = r"([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"


def _ts(expr: str) -> str:
    """ISO text -> naive UTC timestamp; NULL when malformed or impossible."""

    def g(i: int) -> str:
        return f"regexp_extract({expr}, '^{_TS}$', {i})"

    local = f"try_strptime({g(1)} || ' ' || {g(2)}, '%Y-%m-%d %H:%M:%S')"
    micros = f"CAST(rpad(substr({g(3)} || '', 2, 6), 6, '0') AS INTEGER)"
    off = g(4)
    off_minutes = (
        f"(CASE WHEN {off} IN ('', 'Z') THEN 0 ELSE "
        f"(CASE WHEN substr({off},1,1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({off},2,2) AS INTEGER) * 60 + CAST(substr({off},5,2) AS INTEGER)) END)"
    )
    return (
        f"CASE WHEN regexp_full_match({expr}, '{_TS}') THEN "
        f"{local} + to_microseconds({micros}) - to_minutes({off_minutes}) END"
    )


def _date(expr: str) -> str:
    return (
        f"coalesce(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END, "
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') "
        f"THEN CAST(try_strptime({expr}, '%d-%m-%Y') AS DATE) END)"
    )


def _round_up(n: str, d: str, scale: int, factor: int = 1) -> str:
    """factor * n / d rounded half away from zero at ``scale`` places, as DOUBLE.

    Both operands are scaled to whole cents first, so the division is integral.
    """
    num = f"CAST(CAST({n} AS DECIMAL(38,2)) * {100 * factor * 10 ** scale} AS HUGEINT)"
    den = f"CAST(CAST({d} AS DECIMAL(38,2)) * 100 AS HUGEINT)"
    mag = f"((2 * abs({num}) + {den}) // (2 * {den}))"
    return (
        f"CASE WHEN {d} > 0 THEN CAST((CASE WHEN {num} < 0 THEN -{mag} ELSE {mag} END) "
        f"AS DOUBLE) / {10 ** scale} END"
    )


def _round_even(n: str, d: str, scale: int, factor: int = 1) -> str:
    num = f"(CAST({n} AS HUGEINT) * {factor * 10 ** scale})"
    q = f"({num} // {d})"
    rest2 = f"(2 * ({num} - {q} * {d}))"
    bump = f"(CASE WHEN {rest2} > {d} OR ({rest2} = {d} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return f"CASE WHEN {d} > 0 THEN CAST({q} + {bump} AS DOUBLE) / {10 ** scale} END"


ITEMS_TYPED = f"""
items_typed AS (
  SELECT {_clean('app_name')} AS app_name, {_clean('restaurant_id')} AS restaurant_id,
         {_ts(_clean('creation_time_utc'))} AS creation_time_utc,
         {_clean('order_id')} AS order_id, {_clean('user_id')} AS user_id,
         {_clean('printed_card_number')} AS printed_card_number,
         coalesce({_bool(_clean('is_loyalty'))}, false) AS is_loyalty,
         upper(coalesce({_clean('currency')}, 'USD')) AS currency,
         {_clean('lineitem_id')} AS lineitem_id,
         coalesce({_clean('item_category')}, 'Uncategorized') AS item_category,
         {_clean('item_name')} AS item_name,
         {_dec(_clean('item_price'))} AS item_price,
         {_int(_clean('item_quantity'))} AS item_quantity
  FROM order_items
),
items_tagged AS (
  SELECT *, concat_ws('; ',
    CASE WHEN order_id IS NULL THEN 'missing order_id' END,
    CASE WHEN lineitem_id IS NULL THEN 'missing lineitem_id' END,
    CASE WHEN user_id IS NULL THEN 'missing user_id' END,
    CASE WHEN restaurant_id IS NULL THEN 'missing restaurant_id' END,
    CASE WHEN creation_time_utc IS NULL THEN 'invalid or missing creation_time_utc' END,
    CASE WHEN item_price IS NULL THEN 'missing or non-numeric item_price' END,
    CASE WHEN item_price < 0 THEN 'negative item_price' END,
    CASE WHEN item_quantity IS NULL THEN 'missing or non-integer item_quantity' END,
    CASE WHEN item_quantity <= 0 THEN 'non-positive item_quantity' END) AS _reject_reason
  FROM items_typed
),
items_valid AS (
  SELECT * EXCLUDE (_reject_reason), CAST(creation_time_utc AS DATE) AS order_date
  FROM items_tagged WHERE _reject_reason = ''
),
silver_items AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lineitem_id ORDER BY
      app_name NULLS LAST, restaurant_id NULLS LAST, creation_time_utc NULLS LAST,
      order_id NULLS LAST, user_id NULLS LAST, printed_card_number NULLS LAST,
      is_loyalty NULLS LAST, currency NULLS LAST, item_category NULLS LAST,
      item_name NULLS LAST, item_price NULLS LAST, item_quantity NULLS LAST) AS _rn
    FROM items_valid) WHERE _rn = 1
)"""

OPTIONS_SILVER = f"""
options_typed AS (
  SELECT {_clean('order_id')} AS order_id, {_clean('lineitem_id')} AS lineitem_id,
         coalesce({_clean('option_group_name')}, 'General') AS option_group_name,
         {_clean('option_name')} AS option_name,
         {_dec(_clean('option_price'))} AS option_price,
         coalesce({_int(_clean('option_quantity'))}, 1) AS option_quantity
  FROM order_item_options
),
options_tagged AS (
  SELECT *, concat_ws('; ',
    CASE WHEN order_id IS NULL THEN 'missing order_id' END,
    CASE WHEN lineitem_id IS NULL THEN 'missing lineitem_id' END,
    CASE WHEN option_name IS NULL THEN 'missing option_name' END,
    CASE WHEN option_price IS NULL THEN 'missing or non-numeric option_price' END,
    CASE WHEN option_quantity < 0 THEN 'negative option_quantity' END) AS _reject_reason
  FROM options_typed
),
silver_options AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT * EXCLUDE (_reject_reason), row_number() OVER (
      PARTITION BY order_id, lineitem_id, option_group_name, option_name
      ORDER BY option_price, option_quantity) AS _rn
    FROM options_tagged WHERE _reject_reason = '') WHERE _rn = 1
)"""

CALENDAR_SILVER = f"""
calendar_typed AS (
  SELECT {_date(_clean('date_key'))} AS date_key, * EXCLUDE (date_key) FROM date_dim
),
calendar_filled AS (
  SELECT date_key,
    coalesce({_clean('day_of_week')}, dayname(date_key)) AS day_of_week,
    {_int(_clean('week'))} AS week,
    coalesce({_clean('month')}, monthname(date_key)) AS month,
    {_int(_clean('year'))} AS year,
    coalesce({_bool(_clean('is_weekend'))}, dayofweek(date_key) IN (0, 6)) AS is_weekend,
    coalesce({_bool(_clean('is_holiday'))}, false) AS is_holiday,
    {_clean('holiday_name')} AS holiday_name
  FROM calendar_typed
),
calendar_tagged AS (
  SELECT *, concat_ws('; ',
    CASE WHEN date_key IS NULL THEN 'invalid or missing date_key' END,
    CASE WHEN year IS NULL THEN 'missing or non-integer year' END,
    CASE WHEN week IS NULL THEN 'missing or non-integer week' END,
    CASE WHEN week < 1 OR week > 53 THEN 'week out of range 1-53' END) AS _reject_reason
  FROM calendar_filled
),
silver_calendar AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT * EXCLUDE (_reject_reason), row_number() OVER (PARTITION BY date_key ORDER BY
      day_of_week NULLS LAST, week NULLS LAST, month NULLS LAST, year NULLS LAST,
      is_weekend NULLS LAST, is_holiday NULLS LAST, holiday_name NULLS LAST) AS _rn
    FROM calendar_tagged WHERE _reject_reason = '') WHERE _rn = 1
)"""

GOLD = f"""
option_totals AS (
  SELECT order_id, lineitem_id,
    sum(CASE WHEN option_price < 0 THEN -option_price * option_quantity ELSE 0 END) AS discount_amount,
    sum(CASE WHEN option_price > 0 THEN option_price * option_quantity ELSE 0 END) AS addon_amount,
    sum(option_price * option_quantity) AS options_net_amount
  FROM silver_options GROUP BY order_id, lineitem_id
),
lines AS (
  SELECT i.*, i.item_price * i.item_quantity AS item_gross_amount,
    coalesce(t.discount_amount, 0) AS discount_amount,
    coalesce(t.addon_amount, 0) AS addon_amount,
    i.item_price * i.item_quantity + coalesce(t.addon_amount, 0) AS gross_revenue,
    i.item_price * i.item_quantity + coalesce(t.options_net_amount, 0) AS net_revenue,
    coalesce(t.discount_amount, 0) > 0 AS has_discount
  FROM silver_items i LEFT JOIN option_totals t USING (order_id, lineitem_id)
),
orders AS (
  SELECT order_id,
    arg_min_null(restaurant_id, (creation_time_utc, lineitem_id)) AS restaurant_id,
    arg_min_null(user_id, (creation_time_utc, lineitem_id)) AS user_id,
    arg_min_null(app_name, (creation_time_utc, lineitem_id)) AS app_name,
    bool_or(is_loyalty) AS is_loyalty,
    arg_min_null(currency, (creation_time_utc, lineitem_id)) AS currency,
    sum(gross_revenue) AS gross_revenue, sum(discount_amount) AS discount_amount,
    sum(net_revenue) AS net_revenue, sum(item_quantity)::BIGINT AS item_quantity,
    count(*) AS lineitem_count, bool_or(has_discount) AS has_discount,
    arg_min_null(order_date, (creation_time_utc, lineitem_id)) AS order_date
  FROM lines GROUP BY order_id
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


SILVER = _with(ITEMS_TYPED, OPTIONS_SILVER, CALENDAR_SILVER)[: -1]
BASE = _with(ITEMS_TYPED, OPTIONS_SILVER, CALENDAR_SILVER, GOLD)

SNAPSHOT_AS_OF = BASE + f"""
, as_of AS (SELECT max(order_date) AS d FROM orders),
per_user AS (
  SELECT o.user_id, a.d AS snapshot_date, count(*) AS orders_to_date,
    sum(net_revenue) AS clv_to_date, max(order_date) AS last_order_date,
    count(*) FILTER (WHERE a.d - o.order_date <= 180) AS frequency_trailing,
    coalesce(sum(net_revenue) FILTER (WHERE a.d - o.order_date <= 180), 0) AS monetary_trailing,
    coalesce(sum(net_revenue) FILTER (WHERE a.d - o.order_date BETWEEN 181 AND 360), 0) AS prior
  FROM orders o, as_of a GROUP BY o.user_id, a.d
),
m AS (
  SELECT *, CAST(snapshot_date - last_order_date AS INTEGER) AS days_since_last_order,
    CASE WHEN prior > 0 THEN {_round_up('monetary_trailing - prior', 'prior', 1, 100)} END
      AS spend_change_pct
  FROM per_user
),
r AS (
  SELECT m.*,
    (SELECT count(*) FROM m x WHERE x.clv_to_date > m.clv_to_date) AS clv_above,
    (SELECT count(*) FROM m x WHERE x.days_since_last_order < m.days_since_last_order) AS rec_above,
    (SELECT count(*) FROM m x WHERE x.frequency_trailing > m.frequency_trailing) AS freq_above,
    (SELECT count(*) FROM m) - 1 AS span
  FROM m
),
t AS (
  SELECT *,
    CASE WHEN span = 0 OR clv_above * 5 <= span THEN 'High'
         WHEN clv_above * 5 <= span * 4 THEN 'Medium' ELSE 'Low' END AS clv_tier,
    CASE WHEN span = 0 OR rec_above * 5 <= span THEN 'High'
         WHEN rec_above * 5 <= span * 4 THEN 'Medium' ELSE 'Low' END AS recency_score,
    CASE WHEN span = 0 OR freq_above * 5 <= span THEN 'High'
         WHEN freq_above * 5 <= span * 4 THEN 'Medium' ELSE 'Low' END AS frequency_score
  FROM r
),
latest AS (
  SELECT user_id, orders_to_date, CAST(clv_to_date AS DOUBLE) AS clv_to_date, clv_tier,
    days_since_last_order, frequency_trailing, CAST(monetary_trailing AS DOUBLE) AS monetary_trailing,
    spend_change_pct, days_since_last_order > 45 AS churn_risk, recency_score, frequency_score,
    CASE WHEN clv_tier = 'High' AND recency_score = 'High' AND frequency_score = 'High' THEN 'VIP'
         WHEN recency_score = 'High' AND frequency_score = 'Low' THEN 'New Customer'
         WHEN recency_score = 'Low' AND frequency_score = 'Low' THEN 'Churn Risk'
         ELSE 'Regular' END AS rfm_segment,
    snapshot_date
  FROM t
)
"""

DENSE = BASE + f"""
, as_of AS (SELECT max(order_date) AS d FROM orders),
act AS (SELECT user_id, order_date, sum(net_revenue) AS rev, count(*) AS n FROM orders GROUP BY ALL),
bounds AS (SELECT user_id, min(order_date) AS first FROM orders GROUP BY user_id),
spine AS (
  SELECT b.user_id, CAST(s.d AS DATE) AS snapshot_date
  FROM bounds b, as_of a, generate_series(b.first, a.d, INTERVAL 1 DAY) AS s(d)
),
dense AS (
  SELECT s.user_id, s.snapshot_date, coalesce(a.rev, 0) AS rev, coalesce(a.n, 0) AS n
  FROM spine s LEFT JOIN act a ON a.user_id = s.user_id AND a.order_date = s.snapshot_date
),
m AS (
  SELECT user_id, snapshot_date,
    sum(n) OVER w_all AS orders_to_date, sum(rev) OVER w_all AS clv_to_date,
    max(CASE WHEN n > 0 THEN snapshot_date END) OVER w_all AS last_order_date,
    sum(n) OVER w_trail AS frequency_trailing, sum(rev) OVER w_trail AS monetary_trailing,
    coalesce(sum(rev) OVER w_prior, 0) AS prior
  FROM dense
  WINDOW w_all AS (PARTITION BY user_id ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING),
         w_trail AS (PARTITION BY user_id ORDER BY snapshot_date
                     RANGE BETWEEN INTERVAL 180 DAY PRECEDING AND CURRENT ROW),
         w_prior AS (PARTITION BY user_id ORDER BY snapshot_date
                     RANGE BETWEEN INTERVAL 360 DAY PRECEDING AND INTERVAL 181 DAY PRECEDING)
),
m2 AS (
  SELECT *, CAST(snapshot_date - last_order_date AS INTEGER) AS days_since_last_order,
    CASE WHEN prior > 0 THEN {_round_up('monetary_trailing - prior', 'prior', 1, 100)} END
      AS spend_change_pct
  FROM m
),
r AS (
  SELECT *,
    rank() OVER (PARTITION BY snapshot_date ORDER BY clv_to_date DESC) - 1 AS clv_above,
    rank() OVER (PARTITION BY snapshot_date ORDER BY days_since_last_order ASC) - 1 AS rec_above,
    rank() OVER (PARTITION BY snapshot_date ORDER BY frequency_trailing DESC) - 1 AS freq_above,
    count(*) OVER (PARTITION BY snapshot_date) - 1 AS span
  FROM m2
),
t AS (
  SELECT *,
    CASE WHEN span = 0 OR clv_above * 5 <= span THEN 'High'
         WHEN clv_above * 5 <= span * 4 THEN 'Medium' ELSE 'Low' END AS clv_tier,
    CASE WHEN span = 0 OR rec_above * 5 <= span THEN 'High'
         WHEN rec_above * 5 <= span * 4 THEN 'Medium' ELSE 'Low' END AS recency_score,
    CASE WHEN span = 0 OR freq_above * 5 <= span THEN 'High'
         WHEN freq_above * 5 <= span * 4 THEN 'Medium' ELSE 'Low' END AS frequency_score
  FROM r
),
daily AS (
  SELECT user_id, orders_to_date, CAST(clv_to_date AS DOUBLE) AS clv_to_date, clv_tier,
    days_since_last_order, frequency_trailing, CAST(monetary_trailing AS DOUBLE) AS monetary_trailing,
    spend_change_pct, days_since_last_order > 45 AS churn_risk, recency_score, frequency_score,
    CASE WHEN clv_tier = 'High' AND recency_score = 'High' AND frequency_score = 'High' THEN 'VIP'
         WHEN recency_score = 'High' AND frequency_score = 'Low' THEN 'New Customer'
         WHEN recency_score = 'Low' AND frequency_score = 'Low' THEN 'Churn Risk'
         ELSE 'Regular' END AS rfm_segment,
    snapshot_date
  FROM t
)
"""

SALES = BASE + """
, sales AS (
  SELECT l.order_date, c.year, c.month, c.week, c.is_weekend, c.is_holiday, l.restaurant_id,
    l.item_category, sum(l.net_revenue) AS net_revenue, sum(l.item_quantity)::BIGINT AS items_sold,
    count(DISTINCT l.order_id) AS order_count
  FROM lines l LEFT JOIN silver_calendar c ON c.date_key = l.order_date
  GROUP BY ALL
)
"""

MONEY_ORDERS = "CAST(gross_revenue AS DOUBLE) AS gross_revenue, CAST(discount_amount AS DOUBLE) AS discount_amount, CAST(net_revenue AS DOUBLE) AS net_revenue"

ORACLES: dict[str, str] = {
    "cleanse_order_items": SILVER + " SELECT * FROM silver_items",
    "cleanse_item_options": SILVER + " SELECT * FROM silver_options",
    "cleanse_calendar": SILVER + " SELECT * FROM silver_calendar",
    "dim_date": SILVER + " SELECT * FROM silver_calendar",
    "tag_reject_reasons": SILVER + " SELECT * FROM items_tagged",
    "split_valid_invalid": SILVER + " SELECT * FROM items_tagged WHERE _reject_reason <> ''",
    "option_totals": BASE + """ SELECT order_id, lineitem_id,
        CAST(discount_amount AS DOUBLE) AS discount_amount, CAST(addon_amount AS DOUBLE) AS addon_amount,
        CAST(options_net_amount AS DOUBLE) AS options_net_amount FROM option_totals""",
    "fact_order_item": BASE + """ SELECT order_id, lineitem_id, creation_time_utc, restaurant_id,
        user_id, app_name, is_loyalty, currency, item_category, item_name,
        CAST(item_price AS DOUBLE) AS item_price, item_quantity,
        CAST(item_gross_amount AS DOUBLE) AS item_gross_amount,
        CAST(discount_amount AS DOUBLE) AS discount_amount, CAST(addon_amount AS DOUBLE) AS addon_amount,
        CAST(gross_revenue AS DOUBLE) AS gross_revenue, CAST(net_revenue AS DOUBLE) AS net_revenue,
        has_discount, order_date FROM lines""",
    "fact_order": BASE + f""" SELECT order_id, restaurant_id, user_id, app_name, is_loyalty, currency,
        {MONEY_ORDERS}, item_quantity, lineitem_count, has_discount, order_date FROM orders""",
    "dim_customer": BASE + """ SELECT user_id, min(order_date) AS first_order_date,
        max(order_date) AS last_order_date, count(*) AS lifetime_order_count,
        CAST(sum(net_revenue) AS DOUBLE) AS lifetime_net_revenue,
        bool_or(is_loyalty) AS is_loyalty_member FROM orders GROUP BY user_id""",
    "dim_restaurant": BASE + """ SELECT restaurant_id, min(order_date) AS first_order_date,
        max(order_date) AS last_order_date, count(*) AS lifetime_order_count
        FROM orders GROUP BY restaurant_id""",
    "sales_trends": SALES + """ SELECT order_date, year, month, week, is_weekend, is_holiday,
        restaurant_id, item_category, CAST(net_revenue AS DOUBLE) AS net_revenue, items_sold,
        order_count FROM sales""",
    "loyalty_impact": BASE + f""" , per_user AS (
          SELECT is_loyalty, user_id, count(*) AS n FROM orders GROUP BY ALL),
        rc AS (SELECT is_loyalty, count(*) AS customer_count,
          count(*) FILTER (WHERE n > 1) AS repeat_customer_count FROM per_user GROUP BY ALL),
        agg AS (SELECT is_loyalty, count(*) AS order_count, sum(net_revenue) AS total
          FROM orders GROUP BY ALL)
        SELECT is_loyalty, order_count, CAST(total AS DOUBLE) AS total_net_revenue,
          {_round_up('total', 'order_count', 2)} AS avg_order_value, customer_count,
          repeat_customer_count, {_round_up('order_count', 'customer_count', 2)} AS avg_orders_per_customer,
          {_round_up('repeat_customer_count', 'customer_count', 1, 100)} AS repeat_customer_rate
        FROM agg JOIN rc USING (is_loyalty)""",
    "location_performance": BASE + f""" , s AS (
          SELECT restaurant_id, sum(net_revenue) AS total, count(*) AS order_count,
            count(DISTINCT order_date) AS active_days, count(DISTINCT user_id) AS customer_count
          FROM orders GROUP BY restaurant_id)
        SELECT restaurant_id, CAST(total AS DOUBLE) AS total_net_revenue, order_count,
          {_round_up('total', 'order_count', 2)} AS avg_order_value, active_days, customer_count,
          {_round_up('order_count', 'active_days', 2)} AS avg_orders_per_day,
          CAST(rank() OVER (ORDER BY total DESC) AS INTEGER) AS revenue_rank FROM s""",
    "discount_effectiveness": BASE + f""" SELECT has_discount, count(*) AS order_count,
        CAST(sum(gross_revenue) AS DOUBLE) AS gross_revenue,
        CAST(sum(discount_amount) AS DOUBLE) AS discount_amount,
        CAST(sum(net_revenue) AS DOUBLE) AS net_revenue,
        {_round_up('sum(net_revenue)', 'count(*)', 2)} AS avg_order_value
        FROM orders GROUP BY has_discount""",
    "customer_snapshot_as_of": SNAPSHOT_AS_OF + " SELECT * FROM latest",
    "latest_snapshot": SNAPSHOT_AS_OF + " SELECT * FROM latest",
    "fact_customer_daily": DENSE + " SELECT * FROM daily",
    "segment_counts": SNAPSHOT_AS_OF + """ SELECT rfm_segment AS segment, count(*) AS customers
        FROM latest GROUP BY ALL""",
    "churn_kpis": SNAPSHOT_AS_OF + f""" , k AS (SELECT count(*) FILTER (WHERE churn_risk) AS at_risk,
          count(*) AS n, coalesce(sum(CAST(clv_to_date AS DECIMAL(38,2))) FILTER (WHERE churn_risk), 0) AS clv
          FROM latest)
        SELECT at_risk, {_round_up('at_risk', 'n', 1, 100)} AS at_risk_pct,
          CAST(clv AS DOUBLE) AS clv_at_risk FROM k""",
    "category_revenue": SALES + """ SELECT item_category, CAST(sum(net_revenue) AS DOUBLE) AS net_revenue
        FROM sales GROUP BY item_category""",
    "daily_revenue": SALES + """ SELECT order_date, CAST(sum(net_revenue) AS DOUBLE) AS net_revenue,
        coalesce(bool_or(is_holiday), false) AS is_holiday FROM sales GROUP BY order_date""",
    "weekend_revenue": SALES + """ SELECT is_weekend,
        CASE WHEN is_weekend THEN 'Weekend' ELSE 'Weekday' END AS label,
        CAST(sum(net_revenue) AS DOUBLE) AS net_revenue
        FROM sales WHERE is_weekend IS NOT NULL GROUP BY is_weekend""",
    "sales_trends_report": SALES + """ SELECT year, month, CAST(sum(net_revenue) AS DOUBLE) AS net_revenue
        FROM sales WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month""",
}

BOOKING_PAGES = """
WITH parsed AS (
  SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body END AS body
  FROM api_responses WHERE http_status = 200
),
pages AS (
  SELECT *, coalesce(json_type(body) = 'OBJECT', false) AS body_valid FROM parsed
),
orgs AS (
  SELECT run_ts, min(json_extract_string(body, '$.resource.current_organization')) AS organization
  FROM pages
  WHERE endpoint = 'users/me' AND body_valid
    AND coalesce(json_extract_string(body, '$.resource.current_organization'), '') <> ''
  GROUP BY run_ts
),
types AS (
  SELECT DISTINCT run_ts, json_extract_string(e, '$.uri') AS event_type
  FROM (SELECT run_ts, unnest(json_extract(body, '$.collection[*]')) AS e
        FROM pages WHERE endpoint = 'event_types' AND body_valid)
  WHERE coalesce(json_extract_string(e, '$.uri'), '') <> ''
),
listed AS (SELECT t.run_ts, o.organization, t.event_type FROM types t JOIN orgs o USING (run_ts)),
calls AS (
  SELECT p.run_ts,
    coalesce(json_extract_string(e, '$.uri'), '') AS event_id,
    coalesce(json_extract_string(e, '$.event_type'), '') AS event_type,
    coalesce(json_extract_string(e, '$.start_time'), '') AS start_time,
    coalesce(json_extract_string(e, '$.end_time'), '') AS end_time,
    coalesce(json_extract_string(e, '$.status'), 'N/A') AS status,
    coalesce(json_extract_string(e, '$.location.email'), 'N/A') AS invitee_email
  FROM (SELECT run_ts, event_type, unnest(json_extract(body, '$.collection[*]')) AS e
        FROM pages WHERE endpoint = 'scheduled_events' AND body_valid) p
  WHERE EXISTS (SELECT 1 FROM listed l WHERE l.run_ts = p.run_ts AND l.event_type = p.event_type)
)
"""

ORACLES.update({
    "extract_event_types": BOOKING_PAGES + " SELECT run_ts, organization, event_type FROM listed",
    "flatten_scheduled_events": BOOKING_PAGES + """ SELECT event_id, event_type, start_time,
        end_time, status, invitee_email FROM calls
        WHERE run_ts = (SELECT max(run_ts) FROM api_responses)""",
    "booking_feed_run": BOOKING_PAGES + f""" , per_run AS (
          SELECT r.run_ts, count(c.run_ts) AS total,
            count(c.run_ts) FILTER (WHERE c.status = 'completed') AS completed
          FROM (SELECT DISTINCT run_ts FROM api_responses) r LEFT JOIN calls c USING (run_ts)
          GROUP BY r.run_ts)
        SELECT run_ts, total AS total_scheduled_calls, completed AS completed_calls,
          coalesce({_round_even('completed', 'total', 2, 100)}, 0.0) AS completed_calls_percentage
        FROM per_run""",
    "upsert_scheduled_events": BOOKING_PAGES + """ , per_run AS (
          SELECT event_id, run_ts, min(event_type) AS event_type, min(start_time) AS start_time,
            min(end_time) AS end_time, min(status) AS status, min(invitee_email) AS invitee_email
          FROM calls WHERE event_id <> '' GROUP BY event_id, run_ts)
        SELECT event_id, arg_max(event_type, run_ts) AS event_type,
          arg_max(start_time, run_ts) AS start_time, arg_max(end_time, run_ts) AS end_time,
          arg_max(status, run_ts) AS status, arg_max(invitee_email, run_ts) AS invitee_email,
          min(run_ts) AS first_seen_run, max(run_ts) AS last_seen_run, count(*) AS runs_seen
        FROM per_run GROUP BY event_id""",
    "scan_json_pages": """
        WITH parsed AS (
          SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body END AS body
          FROM api_responses WHERE http_status = 200),
        pages AS (SELECT *, coalesce(json_type(body) = 'OBJECT', false) AS body_valid FROM parsed)
        SELECT response_id, run_ts, endpoint, body_valid,
          CASE WHEN endpoint = 'users/me' AND body_valid
               THEN json_extract_string(body, '$.resource.current_organization') END AS organization,
          CASE WHEN endpoint IN ('event_types', 'scheduled_events') AND body_valid
                 AND json_type(body, '$.collection') = 'ARRAY'
               THEN CAST(json_array_length(body, '$.collection') AS INTEGER) END AS collection_size
        FROM pages""",
})

AUDIT = SILVER + """
, quarantined AS (
  SELECT 'order_items' AS table_name, _reject_reason FROM items_tagged WHERE _reject_reason <> ''
  UNION ALL SELECT 'order_item_options', _reject_reason FROM options_tagged WHERE _reject_reason <> ''
  UNION ALL SELECT 'date_dim', _reject_reason FROM calendar_tagged WHERE _reject_reason <> ''
)
"""

DENSE_PARTS = DENSE.replace("daily AS (", "unused AS (")

ORACLES.update({
    "clean_booleans": f"""SELECT raw_value, {_bool('raw_value')} AS parsed,
        coalesce({_bool('raw_value')}, false) AS with_default
        FROM (SELECT DISTINCT is_loyalty AS raw_value FROM order_items)""",
    "clean_numbers": f"""
        SELECT 'item_price' AS column_name, v AS raw_value,
          CAST({_dec(_clean('v'))} AS DECIMAL(12,2)) AS parsed
        FROM (SELECT DISTINCT item_price AS v FROM order_items)
        UNION ALL SELECT 'item_quantity', v, CAST({_int(_clean('v'))} AS DECIMAL(12,2))
        FROM (SELECT DISTINCT item_quantity AS v FROM order_items)
        UNION ALL SELECT 'option_price', v, CAST({_dec(_clean('v'))} AS DECIMAL(12,2))
        FROM (SELECT DISTINCT option_price AS v FROM order_item_options)
        UNION ALL SELECT 'option_quantity', v, CAST({_int(_clean('v'))} AS DECIMAL(12,2))
        FROM (SELECT DISTINCT option_quantity AS v FROM order_item_options)""",
    "clean_temporal": f"""SELECT raw_value, {_ts(_clean('raw_value'))} AS creation_time_utc,
        CAST({_ts(_clean('raw_value'))} AS DATE) AS order_date
        FROM (SELECT DISTINCT creation_time_utc AS raw_value FROM order_items)""",
    "repeat_customers": BASE + """ , per_user AS (
          SELECT is_loyalty, user_id, count(*) AS n FROM orders GROUP BY ALL)
        SELECT is_loyalty, count(*) AS customer_count,
          count(*) FILTER (WHERE n > 1) AS repeat_customer_count FROM per_user GROUP BY ALL""",
    "join_item_options": BASE + """ SELECT lineitem_id, order_id,
        CAST(discount_amount AS DOUBLE) AS discount_amount, CAST(addon_amount AS DOUBLE) AS addon_amount,
        CAST(net_revenue - item_gross_amount AS DOUBLE) AS options_net_amount FROM lines""",
    "join_calendar": BASE + """ SELECT l.lineitem_id, l.order_date, c.year, c.month, c.week,
        c.is_weekend, c.is_holiday FROM lines l LEFT JOIN silver_calendar c ON c.date_key = l.order_date""",
    "customer_bounds": BASE + """ SELECT user_id, min(order_date) AS first_order_date,
        (SELECT max(order_date) FROM orders) AS as_of_date FROM orders GROUP BY user_id""",
    "daily_activity": BASE + """ SELECT user_id, order_date, CAST(sum(net_revenue) AS DOUBLE)
        AS daily_net_revenue, count(*) AS daily_order_count FROM orders GROUP BY ALL""",
    "customer_day_spine": DENSE_PARTS + " SELECT user_id, snapshot_date FROM spine",
    "fill_activity_gaps": DENSE_PARTS + """ SELECT user_id, snapshot_date,
        CAST(rev AS DOUBLE) AS daily_net_revenue, n AS daily_order_count FROM dense""",
    "range_join_calendar": DENSE_PARTS + """ SELECT s.user_id, s.snapshot_date FROM spine s
        WHERE s.snapshot_date IN (SELECT date_key FROM silver_calendar)""",
    "running_clv": DENSE_PARTS + """ SELECT user_id, snapshot_date, orders_to_date,
        CAST(clv_to_date AS DOUBLE) AS clv_to_date FROM m2""",
    "recency_forward_fill": DENSE_PARTS + """ SELECT user_id, snapshot_date, last_order_date,
        days_since_last_order FROM m2""",
    "trailing_activity": DENSE_PARTS + """ SELECT user_id, snapshot_date, frequency_trailing,
        CAST(monetary_trailing AS DOUBLE) AS monetary_trailing FROM m2""",
    "spend_change": DENSE_PARTS + """ SELECT user_id, snapshot_date,
        CAST(prior AS DOUBLE) AS monetary_prior_trailing, spend_change_pct FROM m2""",
    "churn_flag": DENSE_PARTS + """ SELECT user_id, snapshot_date,
        days_since_last_order > 45 AS churn_risk FROM m2""",
    "percentile_tiers": DENSE + """ SELECT user_id, snapshot_date, clv_tier, recency_score,
        frequency_score FROM daily""",
    "rfm_segment": DENSE + " SELECT user_id, snapshot_date, rfm_segment FROM daily",
    "segment_trend": DENSE + """ SELECT snapshot_date, rfm_segment, count(*) AS customers,
        count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY snapshot_date) AS share_pct
        FROM daily GROUP BY snapshot_date, rfm_segment""",
    "churn_trend": DENSE + """ SELECT snapshot_date, count(*) AS customers,
        count(*) FILTER (WHERE churn_risk) AS at_risk,
        CAST(coalesce(sum(CAST(clv_to_date AS DECIMAL(38,2))) FILTER (WHERE churn_risk), 0) AS DOUBLE)
          AS clv_at_risk FROM daily GROUP BY snapshot_date""",
    "segmentation_kpis": SNAPSHOT_AS_OF + """ SELECT count(DISTINCT user_id) AS customers,
        count(*) FILTER (WHERE rfm_segment = 'VIP') AS vip_customers,
        CAST(avg(CAST(clv_to_date AS DECIMAL(38,2))) AS DOUBLE) AS avg_clv FROM latest""",
    "clv_tier_counts": SNAPSHOT_AS_OF + """ SELECT clv_tier AS tier, count(*) AS customers,
        count(*) * 100.0 / (SELECT count(*) FROM latest) AS share_pct FROM latest GROUP BY ALL""",
    "recency_histogram": SNAPSHOT_AS_OF + """ , b AS (
          SELECT min(days_since_last_order) AS lo,
            (max(days_since_last_order) - min(days_since_last_order) + 40) // 40 AS width FROM latest)
        SELECT CAST(lo + (days_since_last_order - lo) // width * width AS INTEGER) AS bin_start,
          CAST(lo + (days_since_last_order - lo) // width * width + width - 1 AS INTEGER) AS bin_end,
          churn_risk, count(*) AS customers FROM latest, b GROUP BY ALL""",
    "churn_outreach_list": SNAPSHOT_AS_OF + """ SELECT user_id, clv_to_date, days_since_last_order,
        spend_change_pct FROM latest WHERE churn_risk""",
    "customer_segmentation_report": SNAPSHOT_AS_OF + """ SELECT user_id, clv_to_date, clv_tier,
        frequency_trailing, monetary_trailing, recency_score, frequency_score, rfm_segment,
        days_since_last_order FROM latest""",
    "churn_risk_report": SNAPSHOT_AS_OF + """ SELECT user_id, clv_to_date, days_since_last_order,
        frequency_trailing, monetary_trailing, spend_change_pct, churn_risk, rfm_segment FROM latest""",
})

ORACLES["loyalty_impact_report"] = (
    "SELECT CASE WHEN is_loyalty THEN 'Loyalty Member' ELSE 'Non-Member' END AS segment, "
    "* EXCLUDE (is_loyalty) FROM (" + ORACLES["loyalty_impact"] + ")"
)
ORACLES["location_performance_report"] = ORACLES["location_performance"]
ORACLES["discount_effectiveness_report"] = (
    "SELECT CASE WHEN has_discount THEN 'Discounted' ELSE 'Full Price' END AS segment, "
    "* EXCLUDE (has_discount) FROM (" + ORACLES["discount_effectiveness"] + ")"
)
ORACLES["discount_kpis"] = (
    "SELECT sum(discount_amount) AS total_discount, "
    "coalesce(sum(order_count) FILTER (WHERE has_discount), 0) AS discounted_orders, "
    "coalesce(sum(order_count) FILTER (WHERE NOT has_discount), 0) AS full_price_orders "
    "FROM (" + ORACLES["discount_effectiveness"] + ")"
)
ORACLES["revenue_unpivot"] = (
    "SELECT segment, metric, amount FROM (" + ORACLES["discount_effectiveness_report"] + ") "
    "UNPIVOT (amount FOR metric IN (gross_revenue, net_revenue))"
)
ORACLES["event_type_completion"] = ORACLES["upsert_scheduled_events"].replace(
    "SELECT event_id, arg_max(event_type, run_ts)", ", ev AS (SELECT event_id, arg_max(event_type, run_ts)"
) + f""") SELECT event_type, count(*) AS events,
    count(*) FILTER (WHERE status = 'completed') AS completed,
    count(*) FILTER (WHERE status = 'canceled') AS canceled,
    {_round_even("count(*) FILTER (WHERE status = 'completed')", 'count(*)', 2, 100)} AS completion_pct
    FROM ev GROUP BY event_type"""

ORACLES.update({
    "menu_item_pairs": SILVER + """, named AS (SELECT DISTINCT order_id, item_name FROM silver_items
          WHERE item_name IS NOT NULL),
        single AS (SELECT item_name, count(*) AS n FROM named GROUP BY item_name),
        pairs AS (SELECT a.item_name AS item_a, b.item_name AS item_b, count(*) AS both_n
          FROM named a JOIN named b ON a.order_id = b.order_id AND a.item_name < b.item_name GROUP BY ALL)
        SELECT item_a, item_b, both_n, x.n, y.n,
          CAST(both_n AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM silver_items) / (x.n * y.n)
        FROM pairs JOIN single x ON x.item_name = item_a JOIN single y ON y.item_name = item_b""",
    "promotion_performance": BASE + f""", used AS (SELECT o.* FROM silver_options o
          JOIN silver_items i USING (order_id, lineitem_id) WHERE option_price < 0 AND option_quantity > 0),
        given AS (SELECT option_name, sum(-option_price * option_quantity) AS discount FROM used GROUP BY ALL),
        per AS (SELECT option_name, count(*) AS n, count(DISTINCT user_id) AS users, sum(net_revenue) AS net
          FROM (SELECT DISTINCT option_name, order_id FROM used) JOIN orders USING (order_id) GROUP BY ALL)
        SELECT option_name, discount, n, users, net, {_round_up('net', 'n', 2)} FROM given JOIN per USING (option_name)""",
    "store_hourly_demand": BASE + f""", span AS (SELECT restaurant_id,
          unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS d FROM lines GROUP BY restaurant_id),
        open_days AS (SELECT restaurant_id, dayname(d) AS day_of_week, count(*) AS days FROM span GROUP BY ALL),
        demand AS (SELECT restaurant_id, dayname(order_date) AS day_of_week,
          CAST(hour(creation_time_utc) AS INTEGER) AS order_hour, count(DISTINCT order_id) AS n,
          sum(item_quantity) AS items, sum(net_revenue) AS net FROM lines GROUP BY ALL)
        SELECT restaurant_id, day_of_week, order_hour, n, items, net, days, {_round_up('n', 'days', 2)}
        FROM demand JOIN open_days USING (restaurant_id, day_of_week)""",
    "cohort_retention": BASE + f""", born AS (SELECT user_id, date_trunc('month', min(order_date)) AS cohort
          FROM orders GROUP BY user_id),
        size AS (SELECT cohort, count(*) AS customers FROM born GROUP BY cohort),
        grid AS (SELECT cohort, customers, CAST(unnest(generate_series(cohort,
          (SELECT date_trunc('month', max(order_date)) FROM orders), INTERVAL 1 MONTH)) AS DATE) AS m FROM size),
        seen AS (SELECT cohort, date_trunc('month', order_date) AS m, count(DISTINCT user_id) AS active,
          sum(net_revenue) AS net FROM orders JOIN born USING (user_id) GROUP BY ALL)
        SELECT CAST(cohort AS DATE), CAST(date_diff('month', cohort, m) AS INTEGER), customers,
          coalesce(active, 0), {_round_up('coalesce(active, 0)', 'customers', 1, 100)}, coalesce(net, 0)
        FROM grid LEFT JOIN seen USING (cohort, m)""",
    "churn_drivers": BASE + f""", cut AS (SELECT max(order_date) - 46 AS d FROM orders),
        people AS (SELECT user_id, max(order_date) FILTER (order_date > d) IS NULL AS churned,
            d - max(order_date) FILTER (order_date <= d) AS idle,
            (max(order_date) FILTER (order_date <= d) - min(order_date)) /
              nullif(count(DISTINCT order_date) FILTER (order_date <= d) - 1, 0) AS pace,
            coalesce(sum(net_revenue) FILTER (d - order_date BETWEEN 0 AND 180), 0) AS recent,
            coalesce(sum(net_revenue) FILTER (d - order_date BETWEEN 181 AND 360), 0) AS prior
          FROM orders, cut GROUP BY user_id, d),
        long AS (SELECT churned, unnest(['days_since_last_order', 'order_interval', 'spend_change_pct']) AS metric,
            unnest([CAST(idle AS DOUBLE), pace,
              CASE WHEN prior > 0 THEN {_round_up('recent - prior', 'prior', 1, 100)} END]) AS v
          FROM people WHERE idle <= 45)
        SELECT metric, count(v), count(v) FILTER (churned), avg(v) FILTER (churned), avg(v) FILTER (NOT churned),
          corr(v, CAST(churned AS INTEGER)) FILTER (v IS NOT NULL) FROM long GROUP BY metric""",
    "monthly_sales_rollup": BASE + f""", sales AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS m,
          restaurant_id, item_category, sum(net_revenue) AS net, sum(item_quantity) AS items,
          count(DISTINCT order_id) AS n FROM lines
          GROUP BY GROUPING SETS ((m, restaurant_id, item_category), (m, restaurant_id), (m, item_category), (m)))
        SELECT a.m, a.restaurant_id, a.item_category, a.net, a.items, a.n,
          CASE WHEN b.net > 0 THEN {_round_up('(a.net - b.net)', 'b.net', 1, 100)} END
        FROM sales a LEFT JOIN sales b ON b.m = a.m - INTERVAL 1 YEAR
          AND b.restaurant_id IS NOT DISTINCT FROM a.restaurant_id
          AND b.item_category IS NOT DISTINCT FROM a.item_category""",
    "location_drivers": BASE + f""", visits AS (SELECT restaurant_id, user_id, count(*) AS n FROM orders GROUP BY ALL),
        loyal AS (SELECT restaurant_id, 100.0 * count(*) FILTER (n > 1) / count(*) AS again FROM visits GROUP BY ALL),
        per AS (SELECT restaurant_id, CAST(sum(net_revenue) AS DOUBLE) AS net,
          {_round_up('sum(net_revenue)', 'count(*)', 2)} AS value,
          {_round_up('count(*)', 'count(DISTINCT order_date)', 2)} AS pace,
          count(DISTINCT order_date) AS days, count(DISTINCT user_id) AS users, avg(item_quantity) AS items,
          100.0 * count(*) FILTER (is_loyalty) / count(*) AS members,
          100.0 * count(*) FILTER (has_discount) / count(*) AS discounts FROM orders GROUP BY ALL),
        ranked AS (SELECT *, percent_rank() OVER (ORDER BY net DESC) <= 0.2 AS top FROM per JOIN loyal USING (restaurant_id)),
        long AS (SELECT top, net, unnest(['avg_order_value', 'avg_orders_per_day', 'active_days', 'customer_count',
            'items_per_order', 'repeat_customer_pct', 'loyalty_order_pct', 'discount_order_pct']) AS metric,
          unnest([CAST(value AS DOUBLE), pace, days, users, items, again, members, discounts]) AS v FROM ranked)
        SELECT metric, avg(v) FILTER (top), avg(v) FILTER (NOT top), corr(v, net) FROM long GROUP BY metric""",
    "promotion_effect": BASE + """, counting AS (SELECT o.*, date_trunc('month', order_date) AS m,
          (SELECT count(*) FROM orders p WHERE p.user_id = o.user_id
            AND p.order_date BETWEEN o.order_date - 181 AND o.order_date - 1) AS earlier,
          (SELECT coalesce(sum(net_revenue), 0) FROM orders p WHERE p.user_id = o.user_id
            AND p.order_date BETWEEN o.order_date + 1 AND o.order_date + 45) AS later
          FROM orders o WHERE order_date <= (SELECT max(order_date) - 45 FROM orders)),
        alike AS (SELECT m, is_loyalty, earlier, avg(later) AS expected FROM counting WHERE NOT has_discount GROUP BY ALL),
        used AS (SELECT DISTINCT option_name, order_id FROM silver_options o JOIN silver_items i USING (order_id, lineitem_id)
          WHERE option_price < 0 AND option_quantity > 0)
        SELECT option_name, count(*), count(expected), avg(later) FILTER (expected IS NOT NULL), avg(expected),
          avg(later) FILTER (expected IS NOT NULL) - avg(expected)
        FROM used JOIN counting USING (order_id) LEFT JOIN alike USING (m, is_loyalty, earlier) GROUP BY option_name""",
})
