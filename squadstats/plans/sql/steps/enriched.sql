SELECT p.country_year, p.name, p.age, p.nationality, p.club, p.value, p.wage, p.overall,
       p.potential, p.pac, p.sho, p.pas, p.dri, p.def, p.phy, p.game_version,
       b.rank, b.confederation, b.year
FROM players p
JOIN best b ON p.country_year = b.country_year
