-- Cases and rows per anchor branch, all three branches present.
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
per_case as (
    select tramite_id,
        max(case when translate(upper(trim(coalesce(tarea_nombre, ''), ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') = 'AUTO DE INICIO' then 1 else 0 end) as p,
        max(case when translate(upper(trim(coalesce(tarea_nombre, ''), ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') = 'ACTUACION JURIDICA' then 1 else 0 end) as f,
        count(*) as n
    from stg where tramite_id is not null group by tramite_id
),
branch as (
    select case when p = 1 then 'primary' when f = 1 then 'fallback' else 'none' end as rama, n from per_case
),
labels as (select unnest(['primary', 'fallback', 'none']) as rama)
select l.rama, count(b.rama) as casos, coalesce(sum(b.n), 0) as tareas
from labels l left join branch b on b.rama = l.rama
group by l.rama
