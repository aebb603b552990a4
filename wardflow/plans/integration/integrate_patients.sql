-- Each outside patient's newest usable details.
with digits as (
    select nr_sequencia, cd_cliente, nm_cliente, nr_cns,
           if(regexp_full_match(dt_nasc, '\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d'),
              try_strptime(dt_nasc, ['%d/%m/%Y', '%Y-%m-%d'])::date, null) as born,
           regexp_replace(columns(['cpf', 'nr_cep', 'tel_celular_ddd', 'tel_celular', 'tel_res_ddd', 'tel_res']),
                          '[^0-9]', '', 'g')
    from tbl_agendamento_consulta
    where cd_cliente is not null
)
select cd_cliente,
       arg_max(nullif(trim(nm_cliente, ' '), ''), nr_sequencia) as nm_cliente,
       arg_max(born, nr_sequencia) as dt_nasc,
       arg_max(nr_cns, nr_sequencia) filter (nr_cns > 0) as nr_cns,
       arg_max(cpf, nr_sequencia) filter (length(cpf) = 11 and cpf <> '00000000000') as cpf,
       arg_max(nr_cep, nr_sequencia) filter (length(nr_cep) = 8) as nr_cep,
       arg_max(tel_celular_ddd || tel_celular, nr_sequencia)
           filter (length(tel_celular_ddd) = 2 and length(tel_celular) in (8, 9)) as nr_celular,
       arg_max(tel_res_ddd || tel_res, nr_sequencia)
           filter (length(tel_res_ddd) = 2 and length(tel_res) in (8, 9)) as nr_telefone,
       count(*) as qt_registros
from digits
group by cd_cliente
