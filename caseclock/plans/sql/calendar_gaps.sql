-- Per year 2016-2025: missing weekend dates, weekday holidays, repeated dates, rows.
with listed as (select cast(D_DIA as date) as d from nonworking_days where D_DIA is not null),
per_date as (select d, count(*) as n from listed group by d),
days as (
    select cast(unnest(generate_series(timestamp '2016-01-01', timestamp '2025-11-30', interval 1 day)) as date) as d
),
missing as (
    select year(d) as anio, count(*) as fines_faltantes from days
    where isodow(d) >= 6 and d not in (select d from per_date) group by year(d)
),
stats as (
    select year(d) as anio, count(case when isodow(d) <= 5 then 1 end) as festivos,
        count(case when n > 1 then 1 end) as repetidas, sum(n) as filas
    from per_date group by year(d)
),
years as (select cast(unnest(range(2016, 2026)) as integer) as anio)
select y.anio, coalesce(m.fines_faltantes, 0) as fines_faltantes, coalesce(s.festivos, 0) as festivos,
    coalesce(s.repetidas, 0) as repetidas, coalesce(s.filas, 0) as filas
from years y left join missing m on m.anio = y.anio left join stats s on s.anio = y.anio
