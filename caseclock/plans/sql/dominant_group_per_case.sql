-- Most frequent work group per case, ignoring 'Sin grupo'; ties go to the last row's group.
with rules_override as (
    select (case when match_text is null or trim(regexp_replace(replace(match_text, chr(160), ' '), '^\s+|\s+$', '', 'g')) = '' or lower(trim(regexp_replace(replace(match_text, chr(160), ' '), '^\s+|\s+$', '', 'g'))) in ('nan', 'none', 'nat') then '' else lower(trim(regexp_replace(strip_accents(replace(trim(regexp_replace(replace(match_text, chr(160), ' '), '^\s+|\s+$', '', 'g')), '–', '-')), '\s+', ' ', 'g'))) end) as k, arg_min(group_name, rule_id) as g from group_rules where rule_kind = 'override' group by 1
),
rules_fallback as (
    select (case when match_text is null or trim(regexp_replace(replace(match_text, chr(160), ' '), '^\s+|\s+$', '', 'g')) = '' or lower(trim(regexp_replace(replace(match_text, chr(160), ' '), '^\s+|\s+$', '', 'g'))) in ('nan', 'none', 'nat') then '' else lower(trim(regexp_replace(strip_accents(replace(trim(regexp_replace(replace(match_text, chr(160), ' '), '^\s+|\s+$', '', 'g')), '–', '-')), '\s+', ' ', 'g'))) end) as k, arg_min(group_name, rule_id) as g from group_rules where rule_kind = 'fallback' group by 1
),
rules_alias as (
    select trim(regexp_replace((case when match_text is null or trim(regexp_replace(replace(match_text, chr(160), ' '), '^\s+|\s+$', '', 'g')) = '' or lower(trim(regexp_replace(replace(match_text, chr(160), ' '), '^\s+|\s+$', '', 'g'))) in ('nan', 'none', 'nat') then '' else lower(trim(regexp_replace(strip_accents(replace(trim(regexp_replace(replace(match_text, chr(160), ' '), '^\s+|\s+$', '', 'g')), '–', '-')), '\s+', ' ', 'g'))) end), '[^a-z0-9]+', ' ', 'g')) as k, arg_min(group_name, rule_id) as g from group_rules where rule_kind = 'alias' group by 1
),
roster as (
    select upper((case when signer_name is null or trim(regexp_replace(replace(signer_name, chr(160), ' '), '^\s+|\s+$', '', 'g')) = '' or lower(trim(regexp_replace(replace(signer_name, chr(160), ' '), '^\s+|\s+$', '', 'g'))) in ('nan', 'none', 'nat') then '' else lower(trim(regexp_replace(strip_accents(replace(trim(regexp_replace(replace(signer_name, chr(160), ' '), '^\s+|\s+$', '', 'g')), '–', '-')), '\s+', ' ', 'g'))) end)) as k, arg_min(group_name, roster_id) as g from signer_roster group by 1
),
units as (
    select distinct ESTADOSGC as u, (case when ESTADOSGC is null or trim(regexp_replace(replace(ESTADOSGC, chr(160), ' '), '^\s+|\s+$', '', 'g')) = '' or lower(trim(regexp_replace(replace(ESTADOSGC, chr(160), ' '), '^\s+|\s+$', '', 'g'))) in ('nan', 'none', 'nat') then '' else lower(trim(regexp_replace(strip_accents(replace(trim(regexp_replace(replace(ESTADOSGC, chr(160), ' '), '^\s+|\s+$', '', 'g')), '–', '-')), '\s+', ' ', 'g'))) end) as ufold, trim(regexp_replace((case when ESTADOSGC is null or trim(regexp_replace(replace(ESTADOSGC, chr(160), ' '), '^\s+|\s+$', '', 'g')) = '' or lower(trim(regexp_replace(replace(ESTADOSGC, chr(160), ' '), '^\s+|\s+$', '', 'g'))) in ('nan', 'none', 'nat') then '' else lower(trim(regexp_replace(strip_accents(replace(trim(regexp_replace(replace(ESTADOSGC, chr(160), ' '), '^\s+|\s+$', '', 'g')), '–', '-')), '\s+', ' ', 'g'))) end), '[^a-z0-9]+', ' ', 'g')) as uk from task_log
),
unit_hits as (
    select u.u, arg_min(r.group_name, r.rule_id) as g
    from units u join group_rules r on r.rule_kind = 'unit_contains'
    where list_bool_and(list_transform(string_split(r.match_text, '|'),
        lambda p: contains(u.uk, trim(regexp_replace(lower(strip_accents(replace(trim(p), '–', '-'))), '[^a-z0-9]+', ' ', 'g')))))
    group by u.u
),
unit_groups as (
    select u.u, case when u.ufold = '' then null else coalesce(h.g, a.g, trim(regexp_replace(replace(trim(regexp_replace(replace(u.u, chr(160), ' '), '^\s+|\s+$', '', 'g')), '–', '-'), '\s+', ' ', 'g'))) end as g
    from units u left join unit_hits h on h.u is not distinct from u.u left join rules_alias a on a.k = u.uk
),
tasks as (
    select distinct TAREA as t, (case when TAREA is null or trim(regexp_replace(replace(TAREA, chr(160), ' '), '^\s+|\s+$', '', 'g')) = '' or lower(trim(regexp_replace(replace(TAREA, chr(160), ' '), '^\s+|\s+$', '', 'g'))) in ('nan', 'none', 'nat') then '' else lower(trim(regexp_replace(strip_accents(replace(trim(regexp_replace(replace(TAREA, chr(160), ' '), '^\s+|\s+$', '', 'g')), '–', '-')), '\s+', ' ', 'g'))) end) as tf from task_log
),
task_hits as (
    select t.t, arg_min(r.group_name, r.rule_id) as g
    from tasks t join group_rules r on r.rule_kind = 'task_contains'
    where contains(t.tf, (case when r.match_text is null or trim(regexp_replace(replace(r.match_text, chr(160), ' '), '^\s+|\s+$', '', 'g')) = '' or lower(trim(regexp_replace(replace(r.match_text, chr(160), ' '), '^\s+|\s+$', '', 'g'))) in ('nan', 'none', 'nat') then '' else lower(trim(regexp_replace(strip_accents(replace(trim(regexp_replace(replace(r.match_text, chr(160), ' '), '^\s+|\s+$', '', 'g')), '–', '-')), '\s+', ' ', 'g'))) end))
    group by t.t
),
classified as (
    select l.*, tk.tf as tarea_norm,
        coalesce(o.g, case when tk.tf = 'firmas' then s.g end, ug.g, fb.g, th.g, 'Sin grupo') as grupo_w,
        coalesce(o.g, ug.g, fb.g, th.g, 'Sin grupo') as grupo_ns
    from task_log l
    left join tasks tk on tk.t is not distinct from l.TAREA
    left join rules_override o on o.k = tk.tf
    left join roster s on tk.tf = 'firmas' and s.k = upper((case when l.FUNCIONARIO is null or trim(regexp_replace(replace(l.FUNCIONARIO, chr(160), ' '), '^\s+|\s+$', '', 'g')) = '' or lower(trim(regexp_replace(replace(l.FUNCIONARIO, chr(160), ' '), '^\s+|\s+$', '', 'g'))) in ('nan', 'none', 'nat') then '' else lower(trim(regexp_replace(strip_accents(replace(trim(regexp_replace(replace(l.FUNCIONARIO, chr(160), ' '), '^\s+|\s+$', '', 'g')), '–', '-')), '\s+', ' ', 'g'))) end))
    left join unit_groups ug on ug.u is not distinct from l.ESTADOSGC
    left join rules_fallback fb on fb.k = tk.tf
    left join task_hits th on th.t is not distinct from l.TAREA
),
gmap as (
    select CODTRAMITE as tramite_id, ORDEN as tarea_orden, tarea_norm,
        arg_min(grupo_w, (source_file, source_row)) as grupo_sgc
    from classified group by CODTRAMITE, ORDEN, tarea_norm
),
grouped_log as (
    select c.*, coalesce(case when trim(g.grupo_sgc) <> '' then g.grupo_sgc end, c.grupo_ns) as grupo_lbl
    from classified c left join gmap g
      on g.tramite_id is not distinct from c.CODTRAMITE and g.tarea_orden is not distinct from c.ORDEN
     and g.tarea_norm is not distinct from c.tarea_norm
),
stg as (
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
        case when regexp_matches(LATITUDVISITA, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') then cast(trim(LATITUDVISITA) as double) end as latitud_visita,
        grupo_lbl
    from grouped_log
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
counts as (
    select tramite_id, grupo_lbl, count(*) as n from mart
    where tramite_id is not null and grupo_lbl <> 'Sin grupo' group by 1, 2
),
top as (
    select tramite_id, max(n) as top from counts group by 1
),
winners as (
    select c.tramite_id, count(*) as ties, max(c.grupo_lbl) as winner
    from counts c join top t on t.tramite_id = c.tramite_id and c.n = t.top group by 1
),
lastrow as (
    select tramite_id,
        arg_max(grupo_lbl, (tarea_orden is null, tarea_orden, tarea_id is null, tarea_id, grupo_lbl)) as last_g
    from mart where tramite_id is not null group by 1
)
select l.tramite_id,
    case when w.ties is null then 'Sin grupo' when w.ties = 1 then w.winner else coalesce(l.last_g, 'Sin grupo') end as grupo
from lastrow l left join winners w on w.tramite_id = l.tramite_id
