-- Portuguese names of the days from Monday, and of the months from January.
SELECT source_file, line_no, purchase_date,
       ['Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', 'Sábado',
        'Domingo'][weekday + 1] AS day_name,
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro',
        'Outubro', 'Novembro', 'Dezembro'][month] AS month_name
FROM {{calendar_parts}}
