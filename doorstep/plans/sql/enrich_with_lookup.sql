SELECT row_id, codice_istat, nome_comune FROM address_rows LEFT JOIN lookup USING (codice_istat)
