-- Folded task names on at least one percent of task lines.
select (case when TAREA is null or trim(regexp_replace(replace(TAREA, chr(160), ' '), '^\s+|\s+$', '', 'g')) = '' or lower(trim(regexp_replace(replace(TAREA, chr(160), ' '), '^\s+|\s+$', '', 'g'))) in ('nan', 'none', 'nat') then '' else lower(trim(regexp_replace(strip_accents(replace(trim(regexp_replace(replace(TAREA, chr(160), ' '), '^\s+|\s+$', '', 'g')), '–', '-')), '\s+', ' ', 'g'))) end) as tarea_norm, count(*) as filas_aprox from task_log group by 1
having count(*) >= 0.01 * (select count(*) from task_log)
