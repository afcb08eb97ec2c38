-- Rows, rows with closed hours and their mean.
with stg as (
    select
        CODTRAMITE as tramite_id, CODTAREA as tarea_id, ORDEN as tarea_orden, TAREA as tarea_nombre,
        PROCESOTRAMITE as proceso, PROCESOTAREA as proceso_tarea,
        CLASIFICACIONPERMISO as clasificacion_permiso, TIPOTRAMITE as tipo_tramite,
        ESTADOTRAMITE as estado_tramite, ESTADOTAREA as estado_tarea, ESTADOSGC as estado_sgc,
        AGRUPACION as agrupacion_sgc, GRUPO as grupo, DECISION as decision, MUNICIPIO as municipio,
        CM as codigo_municipio,
        cast(INICIOTRAMITE as timestamp) as fecha_inicio_tramite,
        cast(TERMINATRAMITE as timestamp) as fecha_fin_tramite,
        cast(INICIATAREA as timestamp) as fecha_inicia_tarea,
        cast(FINALIZATAREA as timestamp) as fecha_finaliza_tarea,
        case
            when regexp_matches(FECHADECIDE, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') then
                case
                    when cast(trim(FECHADECIDE) as double) between 1 and 100000
                        then timestamp '1899-12-30 00:00:00'
                             + to_seconds(cast(round(cast(trim(FECHADECIDE) as double) * 86400) as bigint))
                    when cast(trim(FECHADECIDE) as double) > 1e15
                        then timestamp '1970-01-01 00:00:00'
                             + to_seconds(cast(round(cast(trim(FECHADECIDE) as double) / 1e9) as bigint))
                end
            when regexp_matches(FECHADECIDE, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$')
                then try_cast(replace(FECHADECIDE, 'T', ' ') as timestamp)
        end as fecha_decide,
        case when not isnan(FECHAAUTOINICIO)
            then timestamp '1899-12-30 00:00:00' + to_seconds(cast(round(FECHAAUTOINICIO * 86400) as bigint))
        end as fecha_auto_inicio,
        ANIODECIDE as anio_decide, NUMERODECIDE as numero_decide,
        case when not isnan(LONGITUD) then LONGITUD end as longitud,
        case when not isnan(LATITUD) then LATITUD end as latitud,
        case when regexp_matches(LONGITUDVISITA, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') then cast(trim(LONGITUDVISITA) as double) end as longitud_visita,
        case when regexp_matches(LATITUDVISITA, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') then cast(trim(LATITUDVISITA) as double) end as latitud_visita
    from task_log
),
cal as (
    select distinct cast(D_DIA as date) as d from nonworking_days where D_DIA is not null
),
t as (
    select *, row_number() over () as rid,
        date_trunc('second', fecha_inicia_tarea) as s,
        date_trunc('second', fecha_finaliza_tarea) as e,
        date_trunc('second', least(coalesce(fecha_finaliza_tarea, timestamp '2025-12-01 00:00:00'),
                                   timestamp '2025-12-01 00:00:00')) as a
    from stg
),
spans as (
    select rid, 'closed' as kind, s, e from t where s < e
    union all
    select rid, 'asof' as kind, s, a as e from t where s < a
),
days as (
    select rid, kind, s, e, cast(unnest(generate_series(cast(cast(s as date) as timestamp),
                                                         cast(cast(e as date) as timestamp),
                                                         interval 1 day)) as date) as d
    from spans
),
per_span as (
    select rid, kind,
        sum(case when isodow(d) <= 5 and d not in (select d from cal)
            then greatest(0, epoch(least(e, d + interval '17 hours 30 minutes'))
                           - epoch(greatest(s, d + interval '7 hours 30 minutes')))
            else 0 end) as secs
    from days group by rid, kind
),
tenk as (
    select t.*,
        case when t.s is null or t.e is null then null
             when t.e <= t.s then 0
             else (50 * cast(c.secs as bigint) + 9) // 18 end as h_closed,
        case when t.s is null then null
             when t.a <= t.s then 0
             else (50 * cast(o.secs as bigint) + 9) // 18 end as h_asof
    from t
    left join per_span c on c.rid = t.rid and c.kind = 'closed'
    left join per_span o on o.rid = t.rid and o.kind = 'asof'
),
hrs as (
    select *,
        cast(h_closed / 10000 as decimal(18,4)) as horas_habiles,
        cast(h_asof / 10000 as decimal(18,4)) as horas_habiles_hasta_hoy,
        cast(((h_closed + 5) // 10) / 10000 as decimal(18,4)) as dias_habiles,
        cast(((h_asof + 5) // 10) / 10000 as decimal(18,4)) as dias_habiles_hasta_hoy,
        cast(coalesce((h_closed + 5) // 10, (h_asof + 5) // 10) / 10000 as decimal(18,4)) as dias_habiles_mix
    from tenk
)
select count(*) as filas, count(horas_habiles) as con_horas,
    cast(round(avg(horas_habiles), 2) as decimal(20,2)) as avg_horas_habiles
from hrs
