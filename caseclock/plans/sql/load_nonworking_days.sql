-- Typed calendar rows, repeats kept.
select ID_NOLABORAL as id_nolaboral, cast(D_DIA as date) as fecha_no_laborable,
    cast(YEAR as integer) as anio, cast(MONTH as integer) as mes, cast(DAY as integer) as dia,
    cast(WEEKDAY_NUM as integer) as dia_semana
from nonworking_days
