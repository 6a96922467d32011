SELECT *, MAP {'cpudt': cpudt, 'aedat': aedat, 'budat': strftime(budat, '%Y%m%d')} AS days
FROM {{read_typed_pages}}
