"""DuckDB statements of the rate, currency and discount results, used to test the Spark jobs."""

from timebill.plans.intake_sql import _BASE, _hours

# Posting parameters the statements assume: paying role and as_of.
PAYING_ROLE = 4
AS_OF = "TIMESTAMP '2026-01-01 00:00:00'"

WORK_CODE_RATE_SQL = "SELECT work_code_id, default_amount AS rate FROM work_codes WHERE replace_amount = 1"

_CATEGORIES = """
typed AS (
    SELECT c.*, t.case_master_id AS master FROM cases c JOIN case_types t ON t.case_type_id = c.case_type_id),
defaults AS (
    SELECT case_type_id AS master, d.state_id AS state_id, min(d.def_state_id) AS def_state
    FROM (SELECT case_type_id, unnest(default_states) AS d FROM case_types) GROUP BY 1, 2),
case_cats AS (
    SELECT c.case_id, k.case_category_id, k.case_category_level
    FROM typed c LEFT JOIN defaults d ON d.master = c.master AND d.state_id = c.state_id
    JOIN categories k
      ON (k.case_master_id IS NULL OR k.case_master_id = c.master)
     AND (k.case_type_id IS NULL OR k.case_type_id = c.case_type_id)
     AND (k.state_id IS NULL OR k.state_id = c.state_id OR k.state_id = d.def_state)
     AND (k.application_type_id IS NULL OR k.application_type_id = c.application_type_id)
     AND (k.service_level_id IS NULL OR k.service_level_id = c.service_level_id))
"""

_LISTS = f"""
payers AS (
    SELECT case_id, actor_id FROM (
        SELECT case_id, actor_id, row_number() OVER (
            PARTITION BY case_id ORDER BY case_role_sequence NULLS LAST, actor_id) AS rn
        FROM case_roles WHERE role_type_id = {PAYING_ROLE}) WHERE rn = 1),
lists AS (
    SELECT c.case_id, coalesce(p.actor_id, 0) AS actor_id,
           CASE WHEN coalesce(p.actor_id, 0) <> 0 THEN a.price_list_id END AS own_list_id,
           (SELECT min(price_list_id) FROM price_lists WHERE is_default = 1) AS default_list_id
    FROM cases c LEFT JOIN payers p USING (case_id) LEFT JOIN actors a ON a.name_id = p.actor_id)
"""

CASE_CATEGORIES_SQL = f"WITH {_CATEGORIES} SELECT case_id, case_category_id, case_category_level FROM case_cats"

CASE_PRICE_LISTS_SQL = f"WITH {_LISTS} SELECT case_id, actor_id, own_list_id, default_list_id FROM lists"

NAME_CASE_ROLES_SQL = """
SELECT actor_id AS name_id, case_id, case_role_sequence, role_type_id FROM case_roles
WHERE actor_id IN (SELECT entity_id FROM actors WHERE entity_id IS NOT NULL)
"""

PERSON_DEFAULT_RATE_SQL = """
SELECT login_id, CAST(round(CAST(CAST(hourly_rate AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(15,2)) AS rate
FROM persons
"""

CASE_CURRENCY_SQL = f"""
WITH p AS (
    SELECT case_id, count(DISTINCT actor_id) AS n, min(actor_id) AS actor_id FROM case_roles
    WHERE role_type_id = {PAYING_ROLE} AND case_role_sequence = 1 GROUP BY case_id)
SELECT c.case_id, CAST(coalesce(p.n, 0) AS INTEGER) AS payer_count,
       CASE WHEN p.n = 1 THEN a.currency_id END AS currency_id
FROM cases c LEFT JOIN p USING (case_id) LEFT JOIN actors a ON a.name_id = p.actor_id
"""

SYSTEM_CURRENCY_SQL = "SELECT min(currency_id) FILTER (WHERE is_default = 1) AS currency_id FROM currencies"

DISCOUNT_PRIORITY_SQL = """
WITH n AS (
    SELECT discount_id,
           CASE WHEN case_type_id > 0 THEN case_type_id END AS case_type_id,
           CASE WHEN application_type_id > 0 THEN application_type_id END AS application_type_id,
           state_id, work_code_id, work_code_type
    FROM discount_rules)
SELECT discount_id, case_type_id, application_type_id,
       CAST(CASE WHEN work_code_type IS NOT NULL AND work_code_type <> 'T' THEN 0
            ELSE 16 * (case_type_id IS NOT NULL)::INT
               + 8 * (state_id IS NOT NULL AND NOT regexp_matches(state_id, '^\\s*$'))::INT
               + 4 * (application_type_id IS NOT NULL)::INT
               + 2 * (work_code_id IS NOT NULL AND NOT regexp_matches(work_code_id, '^\\s*$'))::INT
               + coalesce(work_code_type = 'T', false)::INT END AS INTEGER) AS priority
FROM n
"""

_STAGES = f"""
reqs AS (SELECT DISTINCT case_id, work_code, login FROM complete),
pairs AS (SELECT DISTINCT case_id, work_code FROM reqs),
view AS (
    SELECT p.case_id, cc.case_category_id, cc.case_category_level, pe.work_code_id, pe.status_id, pe.actor_id,
           pe.price_list_id, pe.price_large_entity_flag, pe.currency_id, pe.designated_state_id,
           pe.price_chargeable, max(pe.price_change_date) AS price_change_date
    FROM pairs p JOIN case_cats cc ON cc.case_id = p.case_id
    JOIN price_entries pe ON pe.category_id = cc.case_category_id AND pe.work_code_id = p.work_code
    WHERE pe.validate_from_diary IS NULL AND pe.price_change_date <= {AS_OF}
    GROUP BY ALL),
best AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, rank() OVER (PARTITION BY case_id, work_code_id ORDER BY case_category_level NULLS FIRST) AS rk
        FROM view) WHERE rk = 1),
passes AS (
    SELECT r.case_id, r.work_code, r.login, l.actor_id AS case_actor, 1 AS pass,
           coalesce(l.own_list_id, l.default_list_id) AS list_id
    FROM reqs r JOIN lists l USING (case_id)
    UNION ALL
    SELECT r.case_id, r.work_code, r.login, l.actor_id, 2, l.default_list_id
    FROM reqs r JOIN lists l USING (case_id)),
cands AS (
    SELECT DISTINCT p.case_id, p.work_code, p.login, p.pass, p.case_actor, pe.*
    FROM passes p
    JOIN best b ON b.case_id = p.case_id AND b.work_code_id = p.work_code
    JOIN price_entries pe
      ON pe.category_id = b.case_category_id AND pe.work_code_id = b.work_code_id AND pe.actor_id = b.actor_id
     AND pe.price_list_id = b.price_list_id AND pe.status_id = b.status_id AND pe.currency_id = b.currency_id
    WHERE p.list_id IS NOT NULL AND pe.price_list_id = p.list_id AND pe.price_change_date <= {AS_OF}
      AND (lower(pe.login_id) = lower(p.login) OR pe.login_id = '^')),
bylogin AS (
    SELECT * EXCLUDE (any_mine) FROM (
        SELECT *, bool_or(lower(login_id) = lower(login))
                  OVER (PARTITION BY case_id, work_code, login, pass) AS any_mine FROM cands)
    WHERE CASE WHEN any_mine THEN lower(login_id) = lower(login) ELSE login_id = '^' END),
byactor AS (
    SELECT * EXCLUDE (any_theirs) FROM (
        SELECT *, bool_or(actor_id = case_actor)
                  OVER (PARTITION BY case_id, work_code, login, pass) AS any_theirs FROM bylogin)
    WHERE CASE WHEN any_theirs THEN actor_id = case_actor ELSE actor_id = 0 END),
plr AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY case_id, work_code, login
            ORDER BY pass, CAST(price_change_date AS DATE) DESC, price_change_date DESC, price NULLS LAST,
                     currency_id NULLS LAST) AS rn
        FROM byactor) WHERE rn = 1),
ncr AS (
    SELECT actor_id AS name_id, case_id, case_role_sequence, role_type_id FROM case_roles
    WHERE actor_id IN (SELECT entity_id FROM actors WHERE entity_id IS NOT NULL)),
named AS (SELECT DISTINCT name_id FROM ncr),
prates AS (SELECT lower(login_id) AS lk, unnest(rates) AS r FROM persons),
pcand AS (
    SELECT q.case_id, q.work_code, q.login, p.r.rate_id AS rate_id, p.r.work_code_id AS wc,
           p.r.hourly_rate AS hourly_rate, p.r.name_id AS name_id, p.r.role_type_id AS role, p.r.currency AS currency
    FROM reqs q JOIN prates p ON p.lk = lower(q.login) AND (p.r.work_code_id IS NULL OR p.r.work_code_id = q.work_code)),
papplies AS (
    SELECT * FROM pcand c
    WHERE (c.name_id IN (SELECT name_id FROM named)
           AND EXISTS (SELECT 1 FROM ncr WHERE ncr.name_id = c.name_id AND ncr.case_id = c.case_id
                       AND (c.role IS NULL OR c.role = ncr.role_type_id)))
       OR ((c.name_id IS NULL OR c.name_id NOT IN (SELECT name_id FROM named)) AND c.role IS NULL)),
prate AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY case_id, work_code, login
            ORDER BY role DESC NULLS LAST, (wc IS NULL), (name_id IS NULL), rate_id) AS rn
        FROM papplies) WHERE rn = 1),
l1 AS (SELECT work_code_id, default_amount AS r1 FROM work_codes WHERE replace_amount = 1),
l4 AS (
    SELECT lower(login_id) AS lk,
           min(CAST(round(CAST(CAST(hourly_rate AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(15,2))) AS r4
    FROM persons GROUP BY 1),
casc AS (
    SELECT q.case_id, q.work_code, q.login, l1.r1, plr.price AS r2, plr.currency_id AS c2,
           plr.case_id IS NOT NULL AS has2, pr.hourly_rate AS r3, pr.currency AS c3,
           pr.case_id IS NOT NULL AS has3, l4.r4
    FROM reqs q LEFT JOIN l1 ON l1.work_code_id = q.work_code
    LEFT JOIN plr ON plr.case_id = q.case_id AND plr.work_code = q.work_code AND plr.login = q.login
    LEFT JOIN prate pr ON pr.case_id = q.case_id AND pr.work_code = q.work_code AND pr.login = q.login
    LEFT JOIN l4 ON l4.lk = lower(q.login)),
levels AS (
    SELECT *, CASE WHEN r1 IS NOT NULL THEN 1 WHEN has2 THEN 2 WHEN r3 IS NOT NULL THEN 3
                   WHEN r4 IS NOT NULL THEN 4 END AS lvl FROM casc),
rates AS (
    SELECT case_id, work_code, login,
           CAST(CASE lvl WHEN 1 THEN r1 WHEN 2 THEN r2 WHEN 3 THEN r3 WHEN 4 THEN r4 END AS DECIMAL(15,2)) AS rate,
           CAST(lvl AS INTEGER) AS rate_level,
           CASE WHEN lvl = 2 THEN c2 WHEN lvl = 3 THEN c3 WHEN lvl = 4 AND has3 THEN c3 END AS rate_currency,
           coalesce(lvl = 2 AND r2 IS NULL, false) AS null_price
    FROM levels),
payer_cur AS (
    SELECT case_id, count(DISTINCT actor_id) AS n, min(actor_id) AS actor_id FROM case_roles
    WHERE role_type_id = {PAYING_ROLE} AND case_role_sequence = 1 GROUP BY case_id),
case_cur AS (
    SELECT c.case_id, coalesce(p.n, 0) AS payer_count, CASE WHEN p.n = 1 THEN a.currency_id END AS currency_id
    FROM cases c LEFT JOIN payer_cur p USING (case_id) LEFT JOIN actors a ON a.name_id = p.actor_id),
currencies_x AS (
    SELECT r.case_id, r.work_code, r.login,
           coalesce(r.rate_currency, CASE WHEN coalesce(cc.payer_count, 0) > 1 THEN NULL ELSE cc.currency_id END)
               AS currency_id,
           (r.rate_currency IS NULL AND coalesce(cc.payer_count, 0) > 1) AS ambiguous
    FROM rates r LEFT JOIN case_cur cc USING (case_id)),
dpayers AS (SELECT DISTINCT case_id, actor_id FROM case_roles WHERE role_type_id = {PAYING_ROLE}),
dtiers AS (
    SELECT p.case_id, p.work_code, d.discount_id, d.discount_type,
           unnest(range(len(d.tiers))) AS tier_pos, unnest(d.tiers) AS tier
    FROM pairs p JOIN dpayers dp ON dp.case_id = p.case_id
    JOIN discount_rules d ON d.actor_id = dp.actor_id
     AND (d.work_code_type IS NULL OR lower(d.work_code_type) = 't')
     AND (d.work_code_id IS NULL OR d.work_code_id = p.work_code)),
dcands AS (
    SELECT case_id, work_code, discount_id, CAST(tier_pos AS INTEGER) AS tier_pos,
           CAST(coalesce(tier.amount, 0) AS DECIMAL(14,2)) AS threshold, tier.formula AS formula, discount_type
    FROM dtiers),
dprio AS ({DISCOUNT_PRIORITY_SQL}),
dmatch AS (
    SELECT dc.*, dp.priority FROM dcands dc JOIN dprio dp USING (discount_id)
    JOIN discount_rules d USING (discount_id) JOIN cases c ON c.case_id = dc.case_id
    WHERE (dp.case_type_id IS NULL OR dp.case_type_id = c.case_type_id)
      AND (d.state_id IS NULL OR d.state_id = c.state_id)
      AND (dp.application_type_id IS NULL OR dp.application_type_id = c.application_type_id)),
dtop AS (
    SELECT * EXCLUDE (top) FROM (
        SELECT *, max(priority) OVER (PARTITION BY case_id, work_code) AS top FROM dmatch)
    WHERE priority = top),
priced AS (
    SELECT q.group_id, q.tag_pos, q.case_id, q.work_code,
           CAST({_hours('ch.chargeable_secs')} * r.rate AS DECIMAL(16,4)) AS gross
    FROM complete q JOIN charge ch USING (group_id)
    JOIN rates r ON r.case_id = q.case_id AND r.work_code = q.work_code AND r.login = q.login
    WHERE r.rate IS NOT NULL),
tier_win AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT p.group_id, p.tag_pos, p.gross, t.discount_id, t.threshold, t.formula, t.discount_type,
               row_number() OVER (PARTITION BY p.group_id, p.tag_pos
                                  ORDER BY t.threshold DESC, t.discount_id, t.formula) AS rn
        FROM priced p JOIN dtop t ON t.case_id = p.case_id AND t.work_code = p.work_code AND t.threshold <= p.gross)
    WHERE rn = 1)
"""

_WITH = f"WITH {_BASE}, {_CATEGORIES}, {_LISTS}, {_STAGES}"
_VIEW_COLUMNS = ("case_id, case_category_id, case_category_level, work_code_id, status_id, actor_id, price_list_id, "
                 "price_large_entity_flag, currency_id, designated_state_id, price_chargeable, price_change_date")
_CANDIDATE_COLUMNS = ("case_id, work_code, login, pass, actor_id, login_id, price_list_id, currency_id, price, "
                      "price_change_date")
_TIER_COLUMNS = "case_id, work_code, discount_id, tier_pos, threshold, formula, discount_type"

CASE_PRICE_VIEW_SQL = f"{_WITH} SELECT {_VIEW_COLUMNS} FROM view"
BEST_CATEGORY_LEVEL_SQL = f"{_WITH} SELECT {_VIEW_COLUMNS} FROM best"
PRICE_CANDIDATES_SQL = f"{_WITH} SELECT {_CANDIDATE_COLUMNS} FROM cands"
PREFER_LOGIN_PRICES_SQL = f"{_WITH} SELECT {_CANDIDATE_COLUMNS} FROM bylogin"
PREFER_ACTOR_PRICES_SQL = f"{_WITH} SELECT {_CANDIDATE_COLUMNS} FROM byactor"
PRICE_LIST_RATE_SQL = (f"{_WITH} SELECT case_id, work_code, login, pass, price, currency_id, price_list_id, actor_id, "
                       "price_change_date FROM plr")
PERSON_RATE_SQL = f"{_WITH} SELECT case_id, work_code, login, rate_id, hourly_rate, currency FROM prate"
RATE_CASCADE_SQL = f"{_WITH} SELECT case_id, work_code, login, rate, rate_level, rate_currency, null_price FROM rates"
CURRENCY_CASCADE_SQL = f"{_WITH} SELECT case_id, work_code, login, currency_id, ambiguous FROM currencies_x"
DISCOUNT_CANDIDATES_SQL = f"{_WITH} SELECT {_TIER_COLUMNS} FROM dcands"
DISCOUNT_CASE_MATCH_SQL = f"{_WITH} SELECT {_TIER_COLUMNS}, priority FROM dmatch"
TOP_PRIORITY_DISCOUNTS_SQL = f"{_WITH} SELECT {_TIER_COLUMNS}, priority FROM dtop"
DISCOUNT_TIER_SQL = (f"{_WITH} SELECT group_id, tag_pos, gross, discount_id, threshold, formula, discount_type "
                     "FROM tier_win")
