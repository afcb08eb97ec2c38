-- Signing tasks per roster group and year.
with roster as (
    select upper((case when signer_name is null or trim(regexp_replace(replace(signer_name, chr(160), ' '), '^\s+|\s+$', '', 'g')) = '' or lower(trim(regexp_replace(replace(signer_name, chr(160), ' '), '^\s+|\s+$', '', 'g'))) in ('nan', 'none', 'nat') then '' else lower(trim(regexp_replace(strip_accents(replace(trim(regexp_replace(replace(signer_name, chr(160), ' '), '^\s+|\s+$', '', 'g')), '–', '-')), '\s+', ' ', 'g'))) end)) as k, arg_min(group_name, roster_id) as g from signer_roster group by 1
)
select coalesce(r.g, 'Sin firmante') as grupo, cast(year(l.INICIATAREA) as integer) as anio,
    count(*) as firmas, count(distinct l.CODTRAMITE) as casos
from task_log l left join roster r on r.k = upper((case when l.FUNCIONARIO is null or trim(regexp_replace(replace(l.FUNCIONARIO, chr(160), ' '), '^\s+|\s+$', '', 'g')) = '' or lower(trim(regexp_replace(replace(l.FUNCIONARIO, chr(160), ' '), '^\s+|\s+$', '', 'g'))) in ('nan', 'none', 'nat') then '' else lower(trim(regexp_replace(strip_accents(replace(trim(regexp_replace(replace(l.FUNCIONARIO, chr(160), ' '), '^\s+|\s+$', '', 'g')), '–', '-')), '\s+', ' ', 'g'))) end))
where (case when l.TAREA is null or trim(regexp_replace(replace(l.TAREA, chr(160), ' '), '^\s+|\s+$', '', 'g')) = '' or lower(trim(regexp_replace(replace(l.TAREA, chr(160), ' '), '^\s+|\s+$', '', 'g'))) in ('nan', 'none', 'nat') then '' else lower(trim(regexp_replace(strip_accents(replace(trim(regexp_replace(replace(l.TAREA, chr(160), ' '), '^\s+|\s+$', '', 'g')), '–', '-')), '\s+', ' ', 'g'))) end) = 'firmas' and l.INICIATAREA is not null
group by 1, 2
