-- Rows and cases per raw decision-date form, all five forms present.
with forms as (
    select CODTRAMITE,
        case when FECHADECIDE is null then 'null'
             when regexp_matches(FECHADECIDE, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') and cast(trim(FECHADECIDE) as double) between 1 and 100000 then 'serial'
             when regexp_matches(FECHADECIDE, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') and cast(trim(FECHADECIDE) as double) > 1e15 then 'epoch_ns'
             when not regexp_matches(FECHADECIDE, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') and regexp_matches(FECHADECIDE, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$')
                  and try_cast(replace(FECHADECIDE, 'T', ' ') as timestamp) is not null then 'text'
             else 'unparsable' end as forma
    from task_log
),
labels as (select unnest(['null', 'serial', 'epoch_ns', 'text', 'unparsable']) as forma)
select l.forma, count(f.forma) as filas, count(distinct f.CODTRAMITE) as casos
from labels l left join forms f on f.forma = l.forma
group by l.forma
