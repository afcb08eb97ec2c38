-- Deduplicated (case, order, folded task) to work group, first row in file order.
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
        coalesce(o.g, case when tk.tf = 'firmas' then s.g end, ug.g, fb.g, th.g, 'Sin grupo') as grupo_w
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
)
select * from gmap
