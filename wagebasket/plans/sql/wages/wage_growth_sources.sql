WITH years AS (
    SELECT n.year, count(*) AS industry_count,
           round(sum(n.wage::HUGEINT * n.staff) / sum(n.staff)) AS now,
           round(sum(n.wage::HUGEINT * o.staff) / sum(o.staff)) AS with_old_staff,
           round(sum(o.wage::HUGEINT * o.staff) / sum(o.staff)) AS before
    FROM staffed_wages n JOIN staffed_wages o USING (industry_branch_code)
    WHERE o.year = n.year - 1
    GROUP BY ALL
)
SELECT year, industry_count, growth_bp / 100 AS wage_growth_pct, pay_bp / 100 AS pay_effect_pct,
       (growth_bp - pay_bp) / 100 AS mix_effect_pct
FROM (
    SELECT *, round(10000 * (now - before) / nullif(before, 0))::BIGINT AS growth_bp,
           round(10000 * (with_old_staff - before) / nullif(before, 0))::BIGINT AS pay_bp
    FROM years
)
