-- Open cases at each month end, with cases started and closed in the month.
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
),
anchors as (
    select tramite_id,
        coalesce(
            min(case when translate(upper(trim(coalesce(tarea_nombre, ''), ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') = 'AUTO DE INICIO' then tarea_orden end),
            min(case when translate(upper(trim(coalesce(tarea_nombre, ''), ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') = 'ACTUACION JURIDICA' then tarea_orden end)
        ) as orden_inicio_conteo
    from hrs group by tramite_id
),
mart as (
    select h.*, a.orden_inicio_conteo,
        case
            when a.orden_inicio_conteo is null then 'NO'
            when h.tarea_orden < a.orden_inicio_conteo then 'NO'
            when h.fecha_decide is null then 'SI'
            when h.fecha_inicia_tarea is not null and h.fecha_finaliza_tarea is not null
                 and cast(h.fecha_inicia_tarea as date) <= cast(h.fecha_decide as date)
                 and cast(h.fecha_finaliza_tarea as date) <= cast(h.fecha_decide as date) then 'SI'
            else 'NO'
        end as contar_dias_habiles,
        cast(year(h.fecha_inicio_tramite) as integer) as anio_inicio,
        cast(month(h.fecha_inicio_tramite) as integer) as mes_inicio
    from hrs h left join anchors a on h.tramite_id is not distinct from a.tramite_id
),
ranked as (
    select *,
        row_number() over (partition by tramite_id order by
            tarea_orden is null desc, tarea_orden desc, tarea_id is null desc, tarea_id desc,
            municipio desc nulls last, codigo_municipio desc nulls last, clasificacion_permiso desc nulls last,
            tipo_tramite desc nulls last, estado_tramite desc nulls last, decision desc nulls last,
            estado_sgc desc nulls last, agrupacion_sgc desc nulls last, anio_inicio desc nulls last) as rn
    from mart where tramite_id is not null
),
pts as (
    select *,
        case when latitud between 5.9 and 6.6 and longitud between -75.7 and -75.3 then latitud
             when latitud_visita between 5.9 and 6.6 and longitud_visita between -75.7 and -75.3 then latitud_visita end as p_lat,
        case when latitud between 5.9 and 6.6 and longitud between -75.7 and -75.3 then longitud
             when latitud_visita between 5.9 and 6.6 and longitud_visita between -75.7 and -75.3 then longitud_visita end as p_lon,
        case when latitud between 5.9 and 6.6 and longitud between -75.7 and -75.3 then 'TRAMITE'
             when latitud_visita between 5.9 and 6.6 and longitud_visita between -75.7 and -75.3 then 'VISITA' end as p_origin
    from mart where tramite_id is not null
),
pt_ranked as (
    select tramite_id, p_lat, p_lon, p_origin,
        row_number() over (partition by tramite_id order by
            tarea_orden is null desc, tarea_orden desc, tarea_id is null desc, tarea_id desc,
            p_lat desc, p_lon desc, p_origin desc) as rn
    from pts where p_origin is not null
),
totals as (
    select tramite_id,
        min(fecha_inicio_tramite) as fecha_inicio_tramite,
        max(fecha_fin_tramite) as fecha_fin_tramite,
        max(fecha_decide) as fecha_decide,
        count(*) as n_tareas,
        count(case when contar_dias_habiles = 'SI' then 1 end) as n_tareas_sgc,
        cast(sum(case when contar_dias_habiles = 'SI' then horas_habiles end) as decimal(28,4)) as horas_habiles_sgc,
        cast(sum(case when contar_dias_habiles = 'SI' then dias_habiles end) as decimal(28,4)) as dias_habiles_sgc,
        cast(sum(horas_habiles) as decimal(28,4)) as horas_habiles_todas
    from mart where tramite_id is not null group by tramite_id
),
case_mart as (
    select tt.tramite_id, r.municipio, r.codigo_municipio, r.clasificacion_permiso, r.tipo_tramite,
        r.estado_tramite, r.decision, r.estado_sgc, r.agrupacion_sgc, r.anio_inicio,
        tt.fecha_inicio_tramite, tt.fecha_fin_tramite, tt.fecha_decide, tt.n_tareas, tt.n_tareas_sgc,
        tt.horas_habiles_sgc, tt.dias_habiles_sgc, tt.horas_habiles_todas,
        p.p_lat as latitud, p.p_lon as longitud, p.p_origin as origen_coordenada
    from totals tt
    join ranked r on r.tramite_id = tt.tramite_id and r.rn = 1
    left join pt_ranked p on p.tramite_id = tt.tramite_id and p.rn = 1
),
months as (
    select cast(unnest(generate_series(timestamp '2016-01-01', timestamp '2025-11-01', interval 1 month)) as timestamp) as m0
)
select cast(year(m0) as integer) as anio, cast(month(m0) as integer) as mes,
    (select count(*) from case_mart c where c.fecha_inicio_tramite < m0 + interval 1 month
        and (c.fecha_fin_tramite is null or c.fecha_fin_tramite >= m0 + interval 1 month)) as abiertos,
    (select count(*) from case_mart c where c.fecha_inicio_tramite >= m0
        and c.fecha_inicio_tramite < m0 + interval 1 month) as iniciados,
    (select count(*) from case_mart c where c.fecha_fin_tramite >= m0
        and c.fecha_fin_tramite < m0 + interval 1 month) as cerrados
from months
