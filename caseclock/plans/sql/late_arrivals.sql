-- Cases with rows in workbooks after their first one.
with per_file as (
    select CODTRAMITE, source_file, count(*) as n from task_log where CODTRAMITE is not null
    group by CODTRAMITE, source_file
),
firsts as (select CODTRAMITE, min(source_file) as first_file from per_file group by CODTRAMITE)
select p.CODTRAMITE, count(*) as archivos,
    sum(case when p.source_file <> f.first_file then p.n else 0 end) as tardias,
    max(p.source_file) as ultimo
from per_file p join firsts f using (CODTRAMITE)
group by p.CODTRAMITE having count(*) > 1
