-- Sets of task lines equal in every column but the source ones, with more than one member.
with per_source as (
    select * exclude (source_file, source_row), source_file, source_row, count(*) as k
    from task_log group by all
),
sets as (
    select CODTRAMITE, CODTAREA, ORDEN, sum(k) as veces, count(distinct source_file) as archivos,
        sum(case when k > 1 then k else 0 end) as exactos
    from per_source
    group by CODTRAMITE, CODTAREA, ORDEN, TAREA, PROCESOTRAMITE, PROCESOTAREA, CLASIFICACIONPERMISO, TIPOTRAMITE,
        ESTADOTRAMITE, ESTADOTAREA, ESTADOSGC, AGRUPACION, GRUPO, DECISION, MUNICIPIO, CM, INICIOTRAMITE,
        TERMINATRAMITE, INICIATAREA, FINALIZATAREA, FECHADECIDE, FECHAAUTOINICIO, ANIODECIDE, NUMERODECIDE,
        LONGITUD, LATITUD, LONGITUDVISITA, LATITUDVISITA, FECHARADICADOSINA, CODFUNCIONARIO, FUNCIONARIO, TERCERO
)
select CODTRAMITE, CODTAREA, ORDEN, veces, archivos, cast(exactos as bigint) as exactos from sets where veces > 1
