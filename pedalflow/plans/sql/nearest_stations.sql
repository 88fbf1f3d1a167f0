SELECT station, row_number() OVER (PARTITION BY station ORDER BY metres, neighbour)::INT AS rank,
       neighbour, metres
FROM (SELECT station, neighbour, round(metres)::INT AS metres FROM distances)
WHERE metres <= 1000
QUALIFY rank <= 3
